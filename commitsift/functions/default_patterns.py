"""Default pattern sets, used when a run does not specify its own."""

from commitsift.functions.patterns import PERFORMANCE_SET, PatternSets

# Regular expressions for commit messages about lazy evaluation.
LAZY_EVALUATION = """\
delayed.*evaluation
lazy.*evaluation
call-by-need
"""

# Regular expressions for commit messages about performance, one per line. Spaces and the text
# after '#' are part of their patterns.
PERFORMANCE = """\
see.*speedup|see.*speedups|see.*speed-up|seeing.*speedup|seeing.*speedups|seeing.*speed-up|sees.*speedup|sees.*speedups|sees.*speed-up|observe.*speedup|observe.*speedups|observe.*speed-up|observes.*speedup|observes.*speedups|observes.*speed-up|observed.*speedup|observed.*speedups|observed.*speed-up|observing.*speedup|observing.*speedups|observing.*speed-up
vector.*improve|vector.*improves|vector.*improving|vector.*improved|vectorize.*improve|vectorize.*improves|vectorize.*improving|vectorize.*improved|vectorzing.*improve|vectorzing.*improves|vectorzing.*improving|vectorzing.*improved|vectorized.*improve|vectorized.*improves|vectorized.*improving|vectorized.*improved
fast.*memory|faster.*memory
universal.*intrinsics|universal.*intrinsics
backend.*performance|backend.*performances
speedup.*added|speedups.*added|speed-up.*added
fixed.*fast|fixes.*fast #better to remove this seed as 
performance.*problem
more.*efficient
performance.*bug|performance.*fix|performance.*optimization|performance.*inefficien|performance.*bottleneck|performance.*improve
large.*performance|large.*performances
better.*performance|better.*performances
patch.*improve|patch.*improves|patch.*improving|patch.*improved
fixed.*performance|fixed.*performances
improve.*performance|improve.*performances|improves.*performance|improves.*performances|improving.*performance|improving.*performances|improved.*performance|improved.*performances 
optimize.*performance|optimize.*performances|optimizes.*performance|optimizes.*performances|optimized.*performance|optimized.*performances|optimizing.*performance|optimizing.*performances
"""


def default_pattern_sets() -> PatternSets:
    """Return the default sets: ``p1`` for lazy evaluation and ``p2`` for performance."""
    return PatternSets.of(
        {"p1": LAZY_EVALUATION.splitlines(), PERFORMANCE_SET: PERFORMANCE.splitlines()}
    )
