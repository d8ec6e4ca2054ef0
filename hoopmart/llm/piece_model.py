"""Load the vocabulary and settings for lattice segmentation from a SentencePiece model file."""

import math
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"

_Piece = ModelProto.SentencePiece
_PIECE_ROW_TYPE = pa.struct(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float32(),
        "limits": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary with byte fallback.

    `pieces` has a row per ordinary piece: `piece`, `id`, `score` and, for BPE, `limits` (see
    `_merge_limits`). `surfaces` has the bytes that each id stands for, and `byte_ids` the id of
    each of the 256 bytes.
    """

    serialized: bytes
    is_bpe: bool
    adds_prefix: bool
    only_marks_spaces: bool
    pieces: pa.Table
    surfaces: list[bytes]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model from `path`, defaulting to `DEFAULT_MODEL_FILE` in `$TOKENIZER_DIR`."""
        model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
        serialized = model_path.read_bytes()
        proto = ModelProto.FromString(serialized)
        spec = proto.trainer_spec
        if (
            spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not spec.byte_fallback
            or spec.treat_whitespace_as_suffix
            or any(
                entry.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
                for entry in proto.pieces
            )
        ):
            raise ValueError(
                f"{model_path} is not a plain unigram or BPE model with byte fallback"
            )
        is_bpe = spec.model_type == TrainerSpec.BPE
        scores = {
            entry.piece: entry.score
            for entry in proto.pieces
            if entry.type == _Piece.NORMAL
        }
        rows, surfaces, byte_ids = [], [], [0] * 256
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == _Piece.BYTE:
                byte = int(entry.piece[1:-1], 16)
                byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]))
            elif entry.type == _Piece.NORMAL:
                surfaces.append(entry.piece.encode())
                limits = _merge_limits(entry.piece, scores) if is_bpe else []
                if limits is not None:
                    rows.append((entry.piece, piece_id, entry.score, limits))
            else:
                surfaces.append(
                    spec.unk_surface.encode() if entry.type == _Piece.UNKNOWN else b""
                )
        pieces = pa.Table.from_struct_array(pa.array(rows, _PIECE_ROW_TYPE))
        normalizer_spec = proto.normalizer_spec
        only_marks_spaces = normalizer_spec.escape_whitespaces and not (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        flags = is_bpe, normalizer_spec.add_dummy_prefix, only_marks_spaces
        return cls(serialized, *flags, pieces, surfaces, byte_ids)

    def normalizer(self) -> Callable[[str], str]:
        """Return the model's text normaliser as a serialisable function for use on executors."""
        if not self.only_marks_spaces:
            return SentencePieceProcessor(model_proto=self.serialized).normalize
        prefix = SPACE_MARK * self.adds_prefix
        return lambda text: text and prefix + text.replace(" ", SPACE_MARK)

    def longest_piece(self) -> int:
        """Return the maximum piece length in code points."""
        return max(map(len, self.pieces["piece"].to_pylist()))

    def adjacency(self) -> tuple[np.ndarray, np.ndarray]:
        """Build lookup tables for the character bigrams that occur in the vocabulary.

        Returns an array mapping code points to character classes, and an adjacency matrix where
        `[a, b]` is true if class `b` directly follows class `a` in some piece. The array's last
        entry is class 0, which also applies to all higher code points.
        """
        bigrams = {
            pair
            for piece in self.pieces["piece"].to_pylist()
            for pair in pairwise(piece)
        }
        codes = np.array(
            [[ord(left), ord(right)] for left, right in bigrams], int
        ).reshape(-1, 2)
        unique_codes = np.unique(codes)
        classes = np.zeros(unique_codes.max(initial=0) + 2, np.int32)
        classes[unique_codes] = np.arange(1, len(unique_codes) + 1)
        is_adjacent = np.zeros((len(unique_codes) + 1, len(unique_codes) + 1), bool)
        is_adjacent[classes[codes[:, 0]], classes[codes[:, 1]]] = True
        return classes, is_adjacent


def _merge_limits(piece: str, scores: Mapping[str, float]) -> list[float] | None:
    """Return the score thresholds a cross-boundary merge must beat to stop `piece` from forming.

    As BPE builds the piece, its first symbol is a growing prefix. The nth element is the lowest
    score of the merges applied while that prefix has n characters: a higher-scoring merge with an
    adjacent symbol would consume the prefix first. The nth element from the end is the equivalent
    for suffixes. Returns None if the piece is unreachable through BPE merges.
    """
    symbols = list(piece)
    limits = [math.inf] * (2 * len(piece))
    while True:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(merge_scores, default=-math.inf)
        for limit_idx in (len(symbols[0]) - 1, -len(symbols[-1])):
            limits[limit_idx] = min(limits[limit_idx], best_score)
        if best_score == -math.inf:
            return None if merge_scores else limits
        merge_idx = merge_scores.index(best_score)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
