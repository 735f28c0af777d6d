"""Chat template: control strings, reserved token ids and content escaping.

    <s>user[INST]What is 2 + 2?[/INST]<s>assistant[REPLY]4</s>

Each control string maps to one reserved id just above the vocabulary range, so content never
encodes to a reserved id. Control strings within content are escaped, so the rendered text is as
unambiguous as the token ids.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsieve.llm.arrays import binary_array, flatten_bytes, list_array, struct_array
from flowsieve.llm.tokenizer import Encoder

CONTROL_STRINGS = ("<s>", "[INST]", "[/INST]", "[REPLY]", "</s>")
_TURN, _PROMPT, _PROMPT_END, _REPLY, _REPLY_END = range(len(CONTROL_STRINGS))


class ChatTemplate:
    """Converts between conversation turns and token ids using a byte-level vocabulary."""

    def __init__(self, encoder: Encoder) -> None:
        self._encoder = encoder
        self.first_reserved_id = encoder.tokenizer.get_vocab_size()
        special_tokens = [
            token.content
            for token in encoder.tokenizer.get_added_tokens_decoder().values()
        ]
        prefix_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in (*CONTROL_STRINGS, *special_tokens)
            if len(control) > 1
        )
        self._needs_backslash = re.compile("|".join([r"\\", *prefix_patterns]))

    def escape(self, content: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._needs_backslash.sub(r"\g<0>\\", content)

    @staticmethod
    def unescape(contents: pa.Array) -> pa.Array:
        """Reverse `escape` for an array of strings."""
        return pc.replace_substring_regex(contents, r"(?s)\\(.)", r"\1")

    def assemble(
        self, roles: Sequence[str], texts: Sequence[str], trained_role: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode consecutive turns and return the token ids and turn offsets.

        Each role and text is encoded separately, and reserved ids are inserted between them.
        """
        segments = [
            self.escape(part)
            for turn in zip(roles, texts, strict=True)
            for part in turn
        ]
        encoded = self._encoder.encode(pa.array(segments, pa.large_string()))
        offsets = encoded.offsets
        is_reply = np.array([role == trained_role for role in roles], bool)[:, None]
        controls = np.where(
            is_reply, [_TURN, _REPLY, _REPLY_END], [_TURN, _PROMPT, _PROMPT_END]
        )
        insert_positions = np.column_stack(
            [offsets[:-1:2], offsets[1::2], offsets[2::2]]
        )
        reserved_ids = self.first_reserved_id + controls.ravel()
        ids = np.insert(
            encoded.ids.astype(np.int32), insert_positions.ravel(), reserved_ids
        )
        return ids, offsets[::2] + 3 * np.arange(len(roles) + 1)

    def loss_mask(self, ids: np.ndarray, train_on_end: bool) -> np.ndarray:
        """Return a mask selecting reply content and, with `train_on_end`, reply end tokens."""
        is_start, is_end = (
            ids == self.first_reserved_id + control for control in (_REPLY, _REPLY_END)
        )
        in_reply = np.cumsum(is_start) - is_start > np.cumsum(is_end)
        return in_reply | is_end if train_on_end else in_reply

    def read(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Decode each token sequence into its rendered text and a list of (role, text) turns.

        `offsets` delimits the sequences, which must contain only complete turns.
        """
        data, byte_offsets = self._spell(ids)
        turn_starts, separators, turn_ends = (
            np.flatnonzero(ids >= self.first_reserved_id).reshape(-1, 3).T
        )

        def decode_between(left: np.ndarray, right: np.ndarray) -> pa.Array:
            bounds = np.append(np.column_stack([left + 1, right]), len(ids))
            return self.unescape(_to_string_array(data, byte_offsets[bounds])[::2])

        turns = struct_array(
            role=decode_between(turn_starts, separators),
            text=decode_between(separators, turn_ends),
        )
        return _to_string_array(data, byte_offsets[offsets]), list_array(
            turns, np.searchsorted(turn_starts, offsets)
        )

    def masked_texts(
        self, ids: np.ndarray, offsets: np.ndarray, mask: np.ndarray
    ) -> pa.Array:
        """Return the unescaped content selected by `mask` between consecutive offsets."""
        positions = np.flatnonzero(mask & (ids < self.first_reserved_id))
        data, byte_offsets = self._spell(ids[positions])
        return self.unescape(
            _to_string_array(data, byte_offsets[np.searchsorted(positions, offsets)])
        )

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        controls = pa.array(CONTROL_STRINGS, pa.large_binary())
        return flatten_bytes(
            pa.concat_arrays([self._encoder.spellings, controls]).take(ids)
        )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(data, offsets).cast(pa.large_string())
