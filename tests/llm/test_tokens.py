import json
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.arrays import flatten_column
from riskloom.llm.tokens import Encoder, WordCache, tokenize, get_tokenizer_path
from tests.llm.corpus import as_multiset, ids_of

TOKENIZER_NAMES = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = [
    *" \n\t\x85\xa0 　.,'!<aAsStİéŉ́ß9²日🙂\x00\x1f",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "x" * 22,
]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, get_tokenizer_path(name), 2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x2FF)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=20)
    )
    def check_encoding(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert (
            list(map(ids_of, encoder.encode(pa.array(texts)).to_pylist())) == expected
        )

    check_encoding()


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_encoding_matches_tokenizer_for_latin_characters(spark, name):
    text = "".join(f" {chr(code)} a{chr(code)}b{chr(code)}." for code in range(0x300))
    expected = (
        Tokenizer.from_file(get_tokenizer_path(name))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert ids_of(
        Encoder(spark, get_tokenizer_path(name), 2).encode(pa.array([text]))[0].as_py()
    ) == [*expected, 2]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(
    odd_docs, odd_rows, tmp_path
):
    config = json.loads(
        Tokenizer.from_file(get_tokenizer_path(TOKENIZER_NAMES[1])).to_str()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 7])
        for row in odd_rows
    ]
    actual = [
        (row.doc_id, ids_of(row.ids))
        for row in tokenize(odd_docs, str(path), 7).collect()
    ]
    assert as_multiset(actual) == as_multiset(expected)


def test_word_cache_returns_correct_ids_after_reset_at_capacity():
    random, cache = Random(2), WordCache(capacity=20)
    for _ in range(30):
        words = [
            bytes(random.choices(b"a\0", k=random.choice([1, 2, 3, 8, 22, 23, 40])))
            for _ in range(25)
        ]
        actual = cache.ids_of(*flatten_column(pa.array(words)), encode=list)
        assert list(map(ids_of, actual.to_pylist())) == list(map(list, words))


def test_unset_tokenizer_dir_raises_error_naming_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        get_tokenizer_path(TOKENIZER_NAMES[0])
