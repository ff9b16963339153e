"""Published tokenizers: ``.json`` files for tokenizers and ``.model`` files for sentencepiece.

The application reads a file once and sends it along with its tasks, so executors need no copy.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeload.llm.pieces import (
    SPLIT_RULES,
    START_MARKER,
    PieceEncoder,
    split_into_pieces,
    decode_piece,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20

REPLACEMENT_CHAR_PATTERN = regex.compile("\ufffd")
SYMBOLS_ONLY_PATTERN = regex.compile(r"^ ?((?!\ufffd)[\p{P}\p{S}])+$")

# The protobuf field normalizer_spec { add_dummy_prefix: false }, which overrides an earlier one.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"

# What stands before and after a cut in the texts on which each kind of cut is tried.
PROBE_PREFIXES = ["a", "The", " it's", "x 12", "é", "да", "a.", "b,", "(c)", "a\n\nb"]
PROBE_SUFFIXES = [
    "",
    "a",
    "The end",
    "'s",
    "7",
    ".",
    " ",
    "  b",
    "\n",
    "\nb",
    "\u0301",
    "\u00a0a",
]


def read_vocabulary_file(path: str) -> bytes:
    """The content of a local file; a bare file name is looked for in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], path)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to be sent to every executor")
    return file.read_bytes()


class _TokenizersModel:
    def __init__(self, content: bytes):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()

    def tokenize(self, pieces: list[bytes]) -> list[list[int]]:
        texts = list(map(decode_piece, pieces))
        return [
            one.ids
            for one in self._model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def token_texts(self) -> list[str]:
        ids = range(max(self._model.get_vocab().values()) + 1)
        return self._model.decode_batch(
            [[one] for one in ids], skip_special_tokens=False
        )


class _SentencePieceModel:
    def __init__(self, content: bytes):
        self._opening = SentencePieceProcessor(model_proto=content)
        self._continuing = SentencePieceProcessor(
            model_proto=content + NO_LEADING_SPACE
        )

    def tokenize(self, pieces: list[bytes]) -> list[list[int]]:
        models = (
            self._opening if one.startswith(START_MARKER) else self._continuing
            for one in pieces
        )
        return [
            model.encode(decode_piece(piece)) for model, piece in zip(models, pieces)
        ]

    def token_texts(self) -> list[str]:
        return [self._continuing.decode([one]) for one in range(len(self._continuing))]


MODELS = {".json": _TokenizersModel, ".model": _SentencePieceModel}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that adds no special tokens and neither pads nor truncates.

    ``size`` is its number of ids. ``byte_ids`` stand for no whole character, and ``symbol_ids`` for
    only punctuation and symbols. ``cut_before`` holds the kinds of cut that leave it unaffected.
    """

    kind: str
    content: bytes
    size: int
    byte_ids: tuple[int, ...]
    symbol_ids: tuple[int, ...]
    cut_before: str


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer and find out where its texts may be cut.

    Each kind of cut is tried on all of its tokens and on texts that put the cut among awkward
    neighbours. A tokenizer that fails all kinds is given whole texts.
    """
    return _build_vocabulary(_get_tokenizer_format(path), read_vocabulary_file(path))


def vocabulary_words(path: str) -> frozenset[str]:
    """The tokens of a tokenizer that consist of ASCII letters, in lower case."""
    model = MODELS[_get_tokenizer_format(path)](read_vocabulary_file(path))
    tokens = (token.strip().lower() for token in model.token_texts())
    return frozenset(token for token in tokens if token.isascii() and token.isalpha())


def _get_tokenizer_format(path: str) -> str:
    if Path(path).suffix not in MODELS:
        raise ValueError(
            f"a tokenizer's file name must end in {' or '.join(MODELS)}: {path}"
        )
    return Path(path).suffix


@lru_cache(maxsize=4)
def _build_vocabulary(kind: str, content: bytes) -> Vocabulary:
    model = MODELS[kind](content)
    tokens = model.token_texts()

    def is_safe(cut: str) -> bool:
        trials = [
            head + cut + tail for head, tail in product(PROBE_PREFIXES, PROBE_SUFFIXES)
        ]
        texts = pa.array(trials + tokens)
        texts = texts.filter(split_into_pieces(texts, cut)[1] > 1)
        whole, piecewise = (PieceEncoder(model.tokenize, cuts) for cuts in ("", cut))
        return whole.encode(texts) == piecewise.encode(texts)

    byte_ids, symbol_ids = (
        tuple(one for one, text in enumerate(tokens) if pattern.search(text))
        for pattern in (REPLACEMENT_CHAR_PATTERN, SYMBOLS_ONLY_PATTERN)
    )
    cut_before = "".join(filter(is_safe, SPLIT_RULES))
    return Vocabulary(kind, content, len(tokens), byte_ids, symbol_ids, cut_before)


@lru_cache(maxsize=1)
def get_worker_encoder(vocabulary: Vocabulary) -> PieceEncoder:
    """This process's encoder for ``vocabulary``, which keeps what it learns from task to task."""
    return PieceEncoder(
        MODELS[vocabulary.kind](vocabulary.content).tokenize, vocabulary.cut_before
    )
