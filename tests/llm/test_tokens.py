import copy
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docktally.llm.bpe import DEFAULT_TOKENIZER_FILE, Encoder
from docktally.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_prose

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "'v",
    "e",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "1",
    "²",
    "!",
    "é",
    "<|endoftext|>",
    "a" * 40,
]


TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join),
    min_size=1,
)


@settings(max_examples=150, deadline=None)
@given(TEXTS_STRATEGY)
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        library.encode(text).ids for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_chunking_texts_preserves_token_ids(encoder, library, texts, part_bytes):
    chunked_encoder, texts = copy.copy(encoder), [
        *texts,
        " ".join(texts),
        "no\u00a0 \ncut",
    ]
    chunked_encoder._part_bytes = part_bytes
    ids, offsets = chunked_encoder.encode(pa.array(texts))
    expected = [library.encode(text).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert chunked_encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_token_counts_match_reference_tokenizer(spark, encoder, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        " the" * 1024,
        " the" * 1025,
        *(generate_prose(n, 40 * n) for n in range(30)),
    ]
    sizes = [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in texts
    ]
    counts_df = count_tokens(make_corpus(spark, texts), encoder)
    assert sorted(counts_df.collect()) == [
        (n, *size, size[1] > 1024) for n, size in enumerate(sizes)
    ]


def test_fast_path_excludes_vocab_entry_unreachable_by_merges(tmp_path):
    spec = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE).read_text("utf-8")
    )
    byte_vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    spec["added_tokens"] = []
    spec["model"] |= {
        "vocab": byte_vocab | {"ab": 256, "bc": 257, "abc": 258},
        "merges": ["a b", "b c", "a bc"],
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(spec))

    encoder = Encoder(str(path))
    assert set(encoder.whole_tokens.to_pylist()[256:]) == {b"ab", b"bc"}
    assert (
        encoder.encode(pa.array(["abc"]))[0].tolist()
        == Tokenizer.from_file(str(path)).encode("abc").ids
    )
    assert encoder.count(pa.array(["abc", "bc"])).tolist() == [2, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
