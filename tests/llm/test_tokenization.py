"""Compare the transducer with the SentencePiece library on the public model and its variants."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from gridlapse.llm.piece_model import SPACE_MARK, read_piece_model
from gridlapse.llm.settings import PIECE_MODEL, get_tokenizer_path
from gridlapse.llm.tokenization import Tokenizer
from gridlapse.llm.transducer import Transducer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_documents,
    collect_row_counts,
)

# Serialized protobuf fields that override a model's settings when appended to its file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"
WITHOUT_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"
WITHOUT_PREFIX = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACES_SPEC = b"\x1a\x06\x18\x01\x20\x01\x28\x01"


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def texts(model) -> list[str]:
    """Concatenate random pieces to produce texts with many candidate segmentations."""
    reference = SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    pieces = [
        reference.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(len(reference))
    ]
    extra_pieces = [
        " ",
        "  ",
        "\n",
        "=",
        "--",
        "ﬁ",
        "①",
        "ｶﾞ",
        "\U0001f9ec",
        "༃",
        SPACE_MARK,
    ] * 300
    random_texts = [
        "".join(rng.choices(pieces + extra_pieces, k=rng.randint(1, 30)))
        for _ in range(600)
    ]
    repeated_char_texts = [f"x{char * n}y" for char in " -=*." for n in range(40)]
    return [*random_texts, *repeated_char_texts, *EDGE_CASE_TEXTS[1:]]


def _compile_tokenizer(
    model_proto: bytes, model_dir: Path
) -> tuple[Transducer, SentencePieceProcessor]:
    (model_dir / "variant.model").write_bytes(model_proto)
    transducer = Transducer(read_piece_model(str(model_dir / "variant.model")))
    return transducer, SentencePieceProcessor(model_proto=model_proto)


def _with_nfkc_normalization(model: bytes) -> bytes:
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    return model + normalizer_proto + REMOVE_EXTRA_WHITESPACES_SPEC


def _without_byte_fallback(model: bytes) -> bytes:
    """Convert byte pieces to control pieces so that rare characters map to the unknown token."""
    type_prefix = b">\x15\x00\x00\x00\x00\x18"
    return (
        model.replace(type_prefix + b"\x06", type_prefix + b"\x03")
        + WITHOUT_BYTE_FALLBACK
    )


@pytest.mark.parametrize(
    "vary",
    [
        lambda model: model,
        lambda model: model + WITHOUT_PREFIX,
        _with_nfkc_normalization,
        _without_byte_fallback,
    ],
    ids=["as published", "no prefix", "nfkc", "no byte fallback"],
)
def test_bpe_encoding_and_decoding_match_sentencepiece(model, texts, tmp_path, vary):
    transducer, reference = _compile_tokenizer(vary(model), tmp_path)
    encoded = transducer.encode(pa.array(texts))
    assert encoded.to_pylist() == reference.encode(texts)
    assert transducer.decode(encoded).to_pylist() == reference.decode(
        encoded.to_pylist()
    )


def test_unigram_segmentation_scores_match_sentencepiece(model, texts, tmp_path):
    transducer, reference = _compile_tokenizer(
        model + AS_UNIGRAM + WITHOUT_PREFIX, tmp_path
    )
    # Split into words: runs of spaces score -1e9 in this model, so SentencePiece's float sums lose precision.
    words = [
        word for text in texts for word in text.replace(SPACE_MARK, " ").split(" ")
    ]
    encoded = transducer.encode(pa.array(words))
    for actual_ids, expected_ids in zip(
        encoded.to_pylist(), reference.encode(words), strict=True
    ):
        assert sum(reference.get_score(actual_ids)) == pytest.approx(
            sum(reference.get_score(expected_ids))
        )
    assert transducer.decode(encoded).to_pylist() == words


def test_rejects_unsupported_model_type(model, tmp_path):
    with pytest.raises(ValueError, match="not a plain unigram or BPE model"):
        _compile_tokenizer(model + AS_WORD_MODEL, tmp_path)


def test_encodes_and_decodes_dataframe(spark, model):
    reference = SentencePieceProcessor(model_proto=model)
    rows = edge_case_documents()
    tokenizer = Tokenizer(spark, get_tokenizer_path(PIECE_MODEL))
    encoded_df = tokenizer.encode(
        make_documents_df(spark, [*rows, (1, f"a{SPACE_MARK}b")])
    ).drop("text")
    expected = [(i, text or "", True) for i, text in rows] + [(1, "a b", False)]
    assert collect_row_counts(tokenizer.decode(encoded_df)) == Counter(
        (i, tuple(ids := reference.encode(text)), len(ids), lossless, text)
        for i, text, lossless in expected
    )

    edge_case_ids = [None, [], [1, 264, 2], [264, -1, None, 10**6], [264, 3 + 0xFF]]
    edge_case_df = spark.createDataFrame(
        pa.table({"token_ids": pa.array(edge_case_ids, pa.list_(pa.int32()))})
    )
    decoded = [row.text for row in tokenizer.decode(edge_case_df.coalesce(1)).collect()]
    assert decoded == [None, "", "a", "a" + " ⁇ " * 3, "a�"]
