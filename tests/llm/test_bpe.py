import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from commitsift.llm.bpe import BytePairTokenizer
from commitsift.llm.byte_words import pretokenize
from commitsift.llm.queries import standard_tokenizer, token_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    frame,
    generate_text,
)

FRAGMENTS = [
    *"'stmdrevl aA1!\n\t\x1c\x85\xa0\u2003é٣語😀",
    *("'ll", "'re", "  ", "<|endoftext|>", "<|endof", "text|>"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return standard_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=1,
    )
)
def test_encode_batch_matches_reference_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode_batch(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode_batch(ids).to_pylist() == texts


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenize_matches_reference_for_every_code_point(library, plane):
    code_points = (
        p for p in range(plane << 16, plane + 1 << 16) if not 0xD800 <= p < 0xE000
    )
    text = "".join(f"a{character}!{character}1" for character in map(chr, code_points))
    words, _ = pretokenize(pa.array([text]), is_whole=np.array([False]))
    spans = library.pre_tokenizer.pre_tokenize_str(text)
    assert words.equals(pa.array([text[start:stop] for _, (start, stop) in spans]))


def test_contractions_after_recent_unicode_characters_match_reference(
    tokenizer, library
):
    texts = [
        f"{chr(code_point)}'s"
        for code_point in (0xA7CB, 0xA7CE, 0x10D40, 0x11DE0, 0x2EBF0, 0x323B0)
    ]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == expected


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, library):
    long_text = generate_text(random.Random(1), 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "a" * 9,
        "-" * 1_001,
        long_text,
        long_text[:30_000].replace(" ", ""),
    ]
    encoded_df = make_corpus_df(spark, texts).withColumn("ids", tokenizer.encode())
    for row in collect_by_id(
        encoded_df.withColumn("decoded", tokenizer.decode("ids"))
    ).values():
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")
    assert (
        make_corpus_df(spark, []).select(tokenizer.decode(tokenizer.encode())).collect()
        == []
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(94, 256), 50_256, 60_000, 318], k=12) for _ in range(50)
    ]
    df = frame(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "n int, ids array<int>",
    )
    decoded = [
        row[0] for row in df.orderBy("n").select(tokenizer.decode("ids")).collect()
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="a normalizer"):
        BytePairTokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_digests_match_reference(spark, sample_dir, sample, library):
    def compute_digests(text: str) -> dict:
        ids = library.encode(text, add_special_tokens=False).ids
        return {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library.decode(ids, False).encode()
            ).hexdigest(),
        }

    expected = {
        row["doc_id"]: compute_digests(row["text"]) for row in sample("documents")
    }
    assert collect_by_id(token_digests(spark, sample_dir)) == expected
