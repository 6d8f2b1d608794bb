"""Readers for pretrained tokenizer files. The files are opened only on the driver."""

import json
import os
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_START_MARKER = "▁"


def resolve_model_path(path: str | None = None) -> str:
    """Return `path`, falling back to the default model in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def read_model(path: str) -> ModelProto:
    return ModelProto.FromString(Path(path).read_bytes())


def read_word_pieces(path: str) -> tuple[list[str], list[str]]:
    """Return the word-initial pieces and the continuation pieces, without their markers.

    Supports a SentencePiece `.model`, a WordPiece tokenizer `.json`, or a text file with one piece per line in
    which `##` marks a continuation.
    """
    if path.endswith(".model"):
        pieces = [
            piece.piece
            for piece in read_model(path).pieces
            if piece.type == piece.NORMAL
        ]
        initial = [piece[1:] for piece in pieces if piece.startswith(WORD_START_MARKER)]
        return initial, [
            piece for piece in pieces if not piece.startswith(WORD_START_MARKER)
        ]
    text = Path(path).read_text(encoding="utf-8")
    pieces, marker = text.split("\n"), "##"
    if path.endswith(".json"):
        model = json.loads(text)["model"]
        pieces, marker = list(model["vocab"]), model.get("continuing_subword_prefix")
        if not marker:
            raise ValueError(f"{path} does not mark the pieces that continue a word")
    return pieces, [
        piece.removeprefix(marker) for piece in pieces if piece.startswith(marker)
    ]
