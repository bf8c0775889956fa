from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clipwatch.llm.queries import COUNTING_VOCABULARY, TRAINING_VOCABULARY
from clipwatch.llm.tokenizing import _build_word_encoder, resolve_vocabulary_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!'aAsİΣé1中́ 　՘\x1c",
    " word",
    " İ",
    "'ll",
    "<|endoftext|>",
]


@cache
def library_and_ours(name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    return tokenizer, _build_word_encoder(tokenizer, "<u4")


@pytest.mark.parametrize("name", [TRAINING_VOCABULARY, COUNTING_VOCABULARY])
@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encode = library_and_ours(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(pa.array(texts, pa.binary())).to_lists().to_pylist() == expected
