"""Load pieces and scores from a SentencePiece model file."""

from __future__ import annotations

import os
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Spaces, an uppercase letter, a ligature and a tab, which common normalization rules would change.
_NORMALIZATION_PROBE = " A  ﬁ\t "


@dataclass(frozen=True)
class Vocabulary:
    """``ids`` and ``scores`` hold the non-special pieces, with space marks replaced by spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    size: int
    unknown_id: int
    begin_id: int
    end_id: int
    keeps_text: bool

    @property
    def is_merge_type(self) -> bool:
        """Whether the scores are BPE merge ranks rather than unigram log probabilities."""
        return all(score.is_integer() for score in self.scores.values())


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model with byte fallback, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the driver needs access to the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback")
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = {
        model.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
        for token_id in range(model.vocab_size())
        if not any(check(token_id) for check in special_token_checks)
    }
    return Vocabulary(
        ids=ids,
        scores={piece: model.get_score(token_id) for piece, token_id in ids.items()},
        byte_ids=byte_ids,
        size=model.vocab_size(),
        unknown_id=model.unk_id(),
        begin_id=model.bos_id(),
        end_id=model.eos_id(),
        keeps_text=model.normalize(_NORMALIZATION_PROBE)
        == f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARK),
    )
