"""Tokenizers that are loaded from public vocabulary files and serialized to the executors."""

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)

# Latin, Greek, Cyrillic, punctuation, symbols, kana, ideographs and Hangul: blocks whose letters
# and digits are the same in every recent version of Unicode, and so in every regex engine.
_STABLE_UNICODE_RANGES = (
    r"\x00-\x{052F}\x{1E00}-\x{27BF}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)
_MAX_FAST_RUN_LENGTH = 2_000
# SPLIT_PATTERN also splits before the last space of a run, but only after backtracking over it all.
_BEFORE_LAST_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")

Encoder = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class Tokenizer:
    """The name and content of a ``tokenizers`` JSON file or a ``.tiktoken`` rank file."""

    name: str
    content: bytes

    @classmethod
    def read(
        cls, name: str = DEFAULT_TOKENIZER_FILE, folder: str | None = None
    ) -> "Tokenizer":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    @property
    def version(self) -> str:
        """The file name plus a content hash, so a modified vocabulary gets a new version."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as uint32 token ids, without adding special tokens."""
        general_encoder, fast_encoder = _load_encoders(self)
        if fast_encoder is None:
            return list(map(general_encoder, texts.to_pylist()))
        unstable_mask = pc.match_substring_regex(
            texts, f"[^{_STABLE_UNICODE_RANGES}]"
        ).to_pylist()
        return [
            (
                general_encoder(text)
                if has_unstable_chars or _has_long_run(text)
                else fast_encoder(text)
            )
            for text, has_unstable_chars in zip(texts.to_pylist(), unstable_mask)
        ]


def _has_long_run(text: str) -> bool:
    """Detect long whitespace or non-whitespace runs, which the fast encoder cannot handle."""
    chunk_size = _MAX_FAST_RUN_LENGTH // 2
    chunks = (
        text[start : start + chunk_size]
        for start in range(0, len(text) - chunk_size + 1, chunk_size)
    )
    return any(len(chunk.split(maxsplit=1)) < 2 for chunk in chunks)


@lru_cache(maxsize=4)
def _load_encoders(tokenizer: Tokenizer) -> tuple[Encoder, Encoder | None]:
    """Return a general-purpose encoder and, for byte-level BPE, a faster one with the same ids."""
    if tokenizer.name.endswith(".tiktoken"):
        lines = map(bytes.split, tokenizer.content.splitlines())
        fast_encoder = _build_rank_encoder(
            {base64.b64decode(token): int(rank) for token, rank in lines}, {}
        )
        return (
            lambda text: np.concatenate(
                list(map(fast_encoder, _BEFORE_LAST_SPACE.split(text)))
            ),
            fast_encoder,
        )

    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()

    def encode_text(text: str) -> np.ndarray:
        return np.array(
            hf_tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    return encode_text, _try_build_rank_encoder(json.loads(tokenizer.content))


def _build_rank_encoder(
    ranks: dict[bytes, int], special_tokens: dict[str, int]
) -> Encoder:
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def _try_build_rank_encoder(spec: dict) -> Encoder | None:
    """Build a tiktoken encoder if ``spec`` is plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        *(
            token[option]
            for token in added_tokens
            for option in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None
    vocab = model["vocab"]
    merged_ids = [vocab["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if merged_ids != list(range(256, 256 + len(merged_ids))):
        return None

    # Byte-level BPE stores printable bytes as-is and maps the rest to code points starting at 256.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable_bytes)), start=256)
    )
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
        if token_id < 256 + len(merged_ids)
    }
    return _build_rank_encoder(ranks, special_tokens)
