"""Tests for the SentencePiece transducer against the reference library. Small models are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.compare import fetch_sql_rows, collect_values
from tests.frames import single_column_df, frame, get_plan_operators
from tests.llm.corpus import DOCUMENT_SCHEMA, with_extra_columns
from tillroll.llm.piece_transducer import compile_model
from tillroll.llm.pieces import decode_token_ids, encode_documents, load_pieces
from tillroll.llm.queries import document_pieces
from tillroll.llm.vocabularies import resolve_vocabulary_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path("piece_bpe_32k.model"))
    )


def build_small_model(model_type, scores, **normalizer_spec):
    model = ModelProto(normalizer_spec=normalizer_spec)
    piece_types = ModelProto.SentencePiece
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model_type, True
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


def test_sample_documents_match_reference_ids_and_round_trip(spark, data_dir, library):
    texts = fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir)
    expected = {doc_id: library.encode(text) for doc_id, text in texts}
    actual = document_pieces(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in actual} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text(" ▁-=\r\n;)ae", max_size=80)))
def test_encode_and_decode_match_reference_on_arbitrary_text(library, texts):
    token_ids = load_pieces().encode(pa.array(texts, pa.string()))
    expected = [library.encode(text) for text in texts]
    assert token_ids.to_pylist() == expected
    assert load_pieces().decode(token_ids).to_pylist() == [
        library.decode(ids) for ids in expected
    ]


def test_adjacent_piece_merges_match_reference(library):
    rng = random.Random(1)
    texts = [library.decode(rng.sample(range(259, 32_000), 3)) for _ in range(30_000)]
    assert load_pieces().encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("prefix", [False, True])
@pytest.mark.parametrize("squeeze", [False, True])
def test_models_with_arbitrary_scores_and_normalizers_match_reference(
    kind, prefix, squeeze
):
    rng = random.Random(1)
    multichar_pieces = [
        "".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(80)
    ]
    scores = {
        piece: -rng.randint(1, 12) for piece in ["a", "b", "▁", *multichar_pieces]
    }
    model = build_small_model(
        kind, scores, add_dummy_prefix=prefix, remove_extra_whitespaces=squeeze
    )
    texts = [
        "".join(rng.choices("aabbc  é", k=rng.randint(0, 30))) for _ in range(2000)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert compile_model(model).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("rules", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_character_map_normalization_matches_reference(rules, squeeze):
    normalizer_proto = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    model = build_small_model(
        TrainerSpec.UNIGRAM,
        {"a": -2, "▁": -3, "▁a": -4, "fi": -1, "é": -2},
        precompiled_charsmap=ModelProto.FromString(
            normalizer_proto
        ).normalizer_spec.precompiled_charsmap,
        remove_extra_whitespaces=squeeze,
    )
    # Covers composable sequences (combining marks, Hangul jamo), ligatures, whitespace and controls.
    alphabet = (
        "aAe\u0301\u0323\u0302\u1100\u1161\u11a8ｶﾞﬁ㍿¨ﷺ  ▁\u00a0\u200b\t\n\x00\x01🪁"
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [chr(code_point) for code_point in range(0xD800)]
    transducer = compile_model(model)
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert transducer.encode(pa.array(["x", *texts, None])[1:]).to_pylist() == [
        *expected,
        None,
    ]
    assert transducer.encode(pa.array(["", None])).to_pylist() == [[], None]
    assert transducer.encode(pa.array([], pa.string())).to_pylist() == []


def test_rejects_model_with_invalid_character_map():
    with pytest.raises(ValueError, match="character map"):
        compile_model(
            build_small_model(TrainerSpec.BPE, {"a": -1}, precompiled_charsmap=b"rules")
        )


def test_encodes_edge_case_rows_in_single_pass(library):
    rows = [(1, ""), (None, "a▁b"), (2, "<s> 🪁"), (2, "<s> 🪁")]
    rows.append((3, "long text " * 700_000 + "x" * 3000))
    docs_df = with_extra_columns(
        frame(DOCUMENT_SCHEMA, [*rows, (4, None)]), "token_ids", "n_tokens"
    )
    encoded_df = encode_documents(docs_df, load_pieces())
    assert get_plan_operators(encoded_df).count("ArrowEvalPython") == 1
    actual = (
        encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")
        .toArrow()
        .to_pylist()
    )
    token_ids = library.encode([text for _, text in rows])
    expected = [
        (doc_id, ids, len(ids), "▁" not in text)
        for (doc_id, text), ids in zip(rows, token_ids)
    ]
    assert [tuple(row.values()) for row in actual] == [*expected, (4, None, 0, True)]


def test_decodes_null_control_and_invalid_token_ids(library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids_df = single_column_df(
        "array<int>", [None, [], [1, *hello_ids, 2], [lead_byte_id], [-1], [None]]
    )
    texts = collect_values(ids_df, decode_token_ids(F.col("x"), load_pieces()))
    assert texts == [None, "", "hello", "\ufffd", " ⁇ ", " ⁇ "]
