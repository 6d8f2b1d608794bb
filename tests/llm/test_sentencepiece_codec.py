"""Compare the codec with the SentencePiece library, using the published model and small synthetic models."""

import random
import time
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm import sentencepiece_codec
from tripflow.llm.sentencepiece_codec import Transducer, decode, encode
from tripflow.llm.vocabularies import resolve_model_path, read_model
from tripflow.sources.columnar import create_local_df


@cache
def published() -> tuple[Transducer, SentencePieceProcessor]:
    return Transducer(read_model(resolve_model_path())), SentencePieceProcessor(
        model_file=resolve_model_path()
    )


def make_random_model(model_type: str, seed: int, squeeze: bool) -> ModelProto:
    """Build a model with random scores, so the merge order is arbitrary and some pieces are unreachable."""
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        getattr(model.trainer_spec, model_type),
        True,
    )
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (seed % 3 > 0, squeeze)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=ModelProto.SentencePiece.BYTE)
    for piece in sorted(
        {
            *"abé▁",
            *("".join(rng.choices("abé▁", k=rng.randint(2, 4))) for _ in range(70)),
        }
    ):
        model.pieces.add(
            piece=piece,
            score=-rng.randrange(1, 12 if model_type == "BPE" else 4000) / 64,
        )
    return model


@given(st.lists(st.text() | st.text(" ▁\n-=.aeinst<>/", max_size=80), max_size=6))
@settings(deadline=None, max_examples=200)
def test_encode_matches_sentencepiece_and_round_trips(texts):
    transducer, reference = published()
    ids = transducer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference.encode, texts))
    assert transducer.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 400) | st.integers(0, 31_999), max_size=8), max_size=5
    )
)
@settings(deadline=None, max_examples=200)
def test_decode_matches_sentencepiece(id_lists):
    transducer, reference = published()
    decoded = transducer.decode(pa.array(id_lists, pa.list_(pa.int64())))
    assert decoded.to_pylist() == list(map(reference.decode, id_lists))


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_random_models_match_sentencepiece_with_ties_and_collapsed_whitespace(
    kind, seed
):
    model = make_random_model(kind, seed, squeeze=seed % 2 == 0)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aabbé  ü", k=rng.randrange(30))) for _ in range(400)]
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert Transducer(model).encode(pa.array(texts)).to_pylist() == reference.encode(
        texts
    )


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_charsmap_normalization_matches_sentencepiece(rules, seed):
    model = make_random_model("UNIGRAM", seed, squeeze=seed % 2 == 0)
    rng = random.Random(seed)
    normalizer_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_model.normalizer_spec.precompiled_charsmap
    )
    # Covers combining characters, full- and half-width forms, a ligature, Unicode spaces and control characters.
    alphabet = "abeAB  ▁\u0301\u0323\u1100\u1161\u11a8\uff41\uff76\uff9e\ufb01\u00a8\u00a0\u3000\n\x00\x01"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(600)
    ] + ["\x01", "\uff41 " * 5000]
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    transducer = Transducer(model)
    assert transducer.encode(pa.array([*texts, None])).to_pylist() == reference.encode(
        [*texts, ""]
    )
    assert transducer.encode(pa.array([], pa.string())).to_pylist() == []


def test_encodes_one_megabyte_word_within_time_limit():
    (transducer, reference), text = published(), "".join(
        random.Random(1).choices("acgt", k=1 << 20)
    )
    start_time = time.process_time()
    ids = transducer.encode(pa.array([text]))
    assert time.process_time() - start_time < 25
    assert ids.to_pylist() == [reference.encode(text)]


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
@pytest.mark.parametrize("seed", range(4))
def test_unbatched_and_batched_encoding_break_ties_identically(monkeypatch, kind, seed):
    model = make_random_model(kind, seed, squeeze=False)
    rng = random.Random(seed)
    alphabet = sorted(
        {
            char
            for piece in model.pieces
            if piece.type == piece.NORMAL
            for char in piece.piece
        }
    )
    texts = pa.array(
        [
            "".join(rng.choices([*alphabet * 9, "中", "?"], k=rng.randrange(50)))
            for _ in range(200)
        ]
    )
    batched_ids = Transducer(model).encode(texts)
    monkeypatch.setattr(sentencepiece_codec, "_LONG_PART_BYTES", 0)
    monkeypatch.setattr(sentencepiece_codec, "FEW_WALKS", 10**6)
    assert Transducer(model).encode(texts) == batched_ids


def test_rejects_model_without_byte_fallback():
    model = make_random_model("BPE", 1, squeeze=False)
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="no byte fallback"):
        Transducer(model)


def test_dataframe_round_trips_edge_case_duplicate_and_long_texts(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "<s> plain </s>", " " * 100, "many words, " * 150_000]
        ),
        (None, "a"),
        (3, "a"),
    ]
    decoded_df = decode(encode(create_documents_df(spark, rows)))
    assert decoded_df.columns.count("token_ids") == 1 and {"score", "a.b"} <= set(
        decoded_df.columns
    )
    expected = [
        (doc_id, published()[1].encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert sorted(
        collect_rows(decoded_df.select("doc_id", "token_ids", "decoded")), key=repr
    ) == sorted(expected, key=repr)


def test_handles_null_ids_unknown_ids_and_empty_input(spark):
    ids_df = create_local_df(
        spark,
        [(None,), ([],), ([None, -1, 32_000],), ([1, 2],)],
        "token_ids array<int>",
    )
    assert_same_rows(decode(ids_df, keep=[]), [("",), ("",), (" ⁇ " * 3,), ("",)])
    assert collect_rows(encode(create_documents_df(spark, []), with_decoded=True)) == []
