-- The usable records of the result files.
SELECT * FROM result_records WHERE layout <> 'bad'
