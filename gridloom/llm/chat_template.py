"""Chat template with role markers and escaping that prevents special-token injection."""

from __future__ import annotations

import re
from base64 import b64decode
from functools import cached_property
from itertools import chain
from pathlib import Path

import tiktoken

ASSISTANT = "assistant"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# Any other role is formatted as [ROLE]role[TEXT]text[/ROLE].
ROLE = "[ROLE]"
TEXT = "[TEXT]"
END_ROLE = "[/ROLE]"
SPECIAL_TOKENS = (
    "<|endoftext|>",
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE,
    TEXT,
    END_ROLE,
)

# Pre-tokenization pattern expected by the byte-level BPE vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer fails on very long runs of one character class, so text is encoded in chunks. Chunks end
# at a word boundary where possible, which leaves the tokenization unchanged.
TEXT_CHUNK_PATTERN = re.compile(r".{1,8000}\Z|.{0,8000}\S(?= )|.{8000}", re.DOTALL)

_SPECIAL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_SPECIAL_TOKEN_START_PATTERN = re.compile(
    "|".join(
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in SPECIAL_TOKENS
    )
)


def escape(text: str) -> str:
    r"""Double all backslashes and insert a single one into each special token, as in ``[\INST]``."""
    return _SPECIAL_TOKEN_START_PATTERN.sub(r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
    roles = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    parts = _SPECIAL_TOKEN_PATTERN.split(formatted)
    return [
        (roles.get(marker) or unescape(before), unescape(after))
        for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2])
        if marker in roles or marker == TEXT
    ]


class ChatTemplate:
    """Encodes and decodes turns using a byte-level BPE ranks file. Special token ids follow the highest rank."""

    def __init__(self, tokenizer_file: str) -> None:
        self.definition = Path(tokenizer_file).read_bytes()

    @cached_property
    def tokenizer(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.definition.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {
            token: rank
            for rank, token in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode_turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token ids and its loss mask, which is true only for assistant text."""
        encode_special = self.tokenizer.encode_single_token
        opening, closing = ROLE_MARKERS.get(role, (TEXT, END_ROLE))
        role_ids = (
            [] if role in ROLE_MARKERS else [encode_special(ROLE), *self._encode(role)]
        )
        text_ids = self._encode(text)
        ids = [*role_ids, encode_special(opening), *text_ids, encode_special(closing)]
        return ids, [False] * (len(role_ids) + 1) + [role == ASSISTANT] * len(
            text_ids
        ) + [False]

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, errors="strict")

    def _encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(
                    self.tokenizer.encode_ordinary,
                    TEXT_CHUNK_PATTERN.findall(escape(text)),
                )
            )
        )
