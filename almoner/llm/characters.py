"""Match the Unicode character classes of the tokenizer library each vocabulary was built for.

Regex engines ship different Unicode versions, so a recently added character can be a letter in one
and a symbol in another. That changes where text is split, and therefore its tokens. Rather than
hard-coding tables that would go stale, the installed library is probed once on the driver for every
character. Only the differences are sent to executors, which do not need that library.
"""

import re
from collections.abc import Callable, Iterable
from itertools import chain

import regex

# Character classes used by split patterns, each mapped to a member no pattern uses as a literal.
CLASS_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}
DEFAULT_PLACEHOLDER = "#"


def get_assigned_plane_chars() -> str:
    """Return all non-surrogate code points in the four planes with letters, numbers or marks."""
    return "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))


def compile_char_class(characters: Iterable[str]) -> re.Pattern:
    """Compile a character class for ``characters``, merging consecutive code points into ranges."""
    codes = set(map(ord, characters))
    starts, ends = (
        sorted(c for c in codes if c + step not in codes) for step in (-1, 1)
    )
    ranges = "".join(rf"\U{start:08x}-\U{end:08x}" for start, end in zip(starts, ends))
    return re.compile(f"[{ranges}]" if ranges else "(?!)")


class Splitter:
    """Splits text by ``pattern``, using the character classes of a reference regex engine.

    ``members`` takes a character class and a text, and returns the characters of the text that the
    reference engine matches. Characters that the two engines classify differently are replaced with
    placeholders for matching.
    """

    def __init__(self, pattern: str, members: Callable[[str, str], str]):
        self.pattern = regex.compile(pattern)
        self.stand_ins = {}
        characters = get_assigned_plane_chars()
        for name, placeholder in CLASS_PLACEHOLDERS.items():
            local = set("".join(regex.findall(f"{name}+", characters)))
            reference = set(members(name, characters))
            self.stand_ins = {
                ord(c): DEFAULT_PLACEHOLDER for c in local - reference
            } | self.stand_ins
            self.stand_ins |= {ord(c): placeholder for c in reference - local}
        # Prefilter with one range: much faster to search than the exact set, and skips most texts.
        min_code_point = min(self.stand_ins, default=0x10FFFF)
        self.near_dispute = re.compile(rf"[\U{min_code_point:08x}-\U0010ffff]")

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or not self.near_dispute.search(text):
            return self.pattern.findall(text)
        return [text[start:end] for start, end in self.spans(text)]

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [
            match.span()
            for match in self.pattern.finditer(text.translate(self.stand_ins))
        ]


def tiktoken_members(name: str, text: str) -> str:
    """Return the characters of ``text`` that tiktoken matches with the character class ``name``.

    With a vocabulary of single bytes, the token IDs are exactly the bytes that the pattern matches.
    """
    import tiktoken

    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "probe", pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(text)).decode()


def tokenizers_members(name: str, text: str) -> str:
    from tokenizers import Regex, normalizers

    return normalizers.Replace(Regex(f"[^{name}]+"), "").normalize_str(text)
