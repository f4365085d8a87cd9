"""Load a byte-level BPE vocabulary file for fast encoding inside Python workers."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

# How byte-level BPE files split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each printable stand-in character of a vocabulary file means."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Token ids of texts as the file's own library gives them, without begin or end tokens.

    Where the file's ids follow its merge order, as byte-level BPE files do,
    the merges run in tiktoken, several times as fast; any other file is left
    to ``tokenizers``. Strings of added tokens inside a text become those
    tokens, which is that library's default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, special = stored["model"], {t["content"]: t["id"] for t in stored["added_tokens"]}
        vocab, merges = model["vocab"], model.get("merges", [])
        pairs = ("".join(m.split(" ") if isinstance(m, str) else m) for m in merges)
        plain = (
            stored.get("normalizer") is None and stored["pre_tokenizer"].get("type") == "ByteLevel"
            and stored["pre_tokenizer"].get("use_regex", True) and not stored["pre_tokenizer"]["add_prefix_space"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in stored["added_tokens"])
            and all(vocab.get(p) == 256 + i for i, p in enumerate(pairs))
        )
        self.special = special
        if plain:
            import tiktoken

            byte = _byte_of()
            ranks = {bytes(byte[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
            encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
            self.ids = lambda text: np.asarray(encoding.encode_to_numpy(text, allowed_special="all"), np.uint32)
            self.length = lambda piece: len(encoding.encode_ordinary(piece))
        else:
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(path)
            self.ids = lambda text: np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
            self.length = None


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept by the Python worker."""
    return Encoder(path)
