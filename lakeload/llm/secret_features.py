"""Find candidate secrets in text and extract numeric features for each one."""

import math
import re
import string
from collections import Counter
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SECRET_NAME_PATTERN = (
    r"(?:password|passwd|passphrase|pwd|secret|token|key|credential)\w*"
)

# Valid in both RE2 and Python. Group 1 captures a private key block, a URL password, a value
# assigned to a secret-like name, or any long unbroken string. Earlier patterns win on overlap.
CANDIDATE_PATTERNS = {
    "private_key": r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\\\s]{32,}"
    r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?)",
    "url_password": r"://[^\s:/@]*:([^\s/@]{4,})@",
    "assigned": f"(?i){SECRET_NAME_PATTERN}"
    r"""["']?[ \t]*(?:=>|:=|=|:)[ \t]*["']?([!#-&(-+\--:<-~]{6,})""",
    "opaque": r"([\w+/-]{16,}(?:\.[\w-]{16,})*={0,2})",
}

# Also consume names with no value; otherwise Python rescans the rest of the name at each keyword.
SEARCH_PATTERNS = CANDIDATE_PATTERNS | {
    "assigned": f"{CANDIDATE_PATTERNS['assigned']}|{SECRET_NAME_PATTERN}"
}

# Matches long unbroken strings that are just a word, or words joined by hyphens and slashes.
PLAIN_WORDS_PATTERN = re.compile(r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)(?:[/-]|$))++")

# Documented credential prefixes of widely used providers.
PROVIDER_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "eyJ",
        "ghp_",
        "gho_",
        "ghs_",
        "github_pat_",
        "glpat-",
        "hf_",
    ),
    *("npm_", "sk-", "sk_live_", "xoxb-", "xoxp-", "-----BEGIN"),
)

# Context keywords that suggest a secret or a benign value, respectively.
SECRET_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key pass passphrase "
    "passwd password private pwd secret token".split()
)
BENIGN_WORDS = frozenset(
    "build checksum commit digest etag fingerprint hash id image integrity md order public "
    "request revision serial sha trace uuid version".split()
)
CONTEXT_KEYWORDS = SECRET_WORDS | BENIGN_WORDS

# Path keywords for docs and samples, generated files, and configuration, respectively.
PATH_WORDS = [
    frozenset(
        "doc docs example examples fixture fixtures readme sample test tests".split()
    ),
    frozenset("changelog dist lock min sum vendor".split()),
    frozenset(
        "conf config credentials deploy env ini properties secrets settings".split()
    ),
]

# Value formats: hexadecimal, UUID, and placeholder or code fragment.
VALUE_FORMAT_PATTERNS = [
    re.compile(r"^[0-9a-fA-F]+$"),
    re.compile(r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"),
    re.compile(r"^[$%<{\[]|[(\[)>}\]]$"),
]

NEIGHBOUR_CHARS, NEIGHBOUR_WORDS = 64, 4
SHORTEST_WORD, LONGEST_WORD = 4, 12
WORD_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
NAME_CHARS = frozenset(string.ascii_letters + string.digits + "_")
ASSIGNMENT_CHARS = frozenset("=:>\"' \t")


def find_candidates(texts: pa.Array) -> list[tuple[int, int, int, str]]:
    """Return all candidates as sorted, non-overlapping (row, start, end, kind) tuples.

    RE2 prefilters to the few texts that match each pattern.
    """
    candidates, masks_by_row = [], {}
    for kind, pattern in CANDIDATE_PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
            text = texts[row].as_py()
            matched_mask = masks_by_row.setdefault(row, bytearray(len(text)))
            for match in re.finditer(SEARCH_PATTERNS[kind], text, re.ASCII):
                start, end = match.span(1)
                if (
                    match[1]
                    and 1 not in matched_mask[start:end]
                    and not _is_plain_words(kind, match[1])
                ):
                    matched_mask[start:end] = b"\1" * (end - start)
                    candidates.append((row, start, end, kind))
    return sorted(candidates)


def _is_plain_words(kind: str, value: str) -> bool:
    return kind == "opaque" and PLAIN_WORDS_PATTERN.fullmatch(value) is not None


def extract_features(
    text: str, start: int, end: int, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Return a candidate's length, character, dictionary coverage, path and context features."""
    value = text[start:end]
    left_context = _get_left_context(text, start)
    right_context = text[end : end + NEIGHBOUR_CHARS]
    features = [
        len(value),
        *_character_features(value),
        _dictionary_coverage(value, dictionary),
        *_path_features(path),
        *_context_features(left_context, right_context),
    ]
    return list(map(float, features))


def _find_run_start(text: str, end: int, characters: frozenset[str]) -> int:
    while end and text[end - 1] in characters:
        end -= 1
    return end


def _get_left_context(text: str, start: int) -> str:
    """Return the text before a value, compacting a long or padded secret-like name to fit the window.

    Words after the name's first secret keyword are dropped unless they are in ``CONTEXT_KEYWORDS``.
    """
    name_end = _find_run_start(text, start, ASSIGNMENT_CHARS)
    separator = re.sub(r"[ \t]+", " ", text[name_end:start])
    if "=" in separator or ":" in separator:
        name_start = _find_run_start(text, name_end, NAME_CHARS)
        words = _words(text[name_start:name_end])
        keyword_index = next(
            (i for i, word in enumerate(words) if word in SECRET_WORDS), None
        )
        if keyword_index is not None:
            keywords = [
                word for word in words[keyword_index:] if word in CONTEXT_KEYWORDS
            ]
            prefix = text[max(name_start - NEIGHBOUR_CHARS, 0) : name_start]
            return (prefix + "_".join(words[:keyword_index] + keywords) + separator)[
                -NEIGHBOUR_CHARS:
            ]
    return text[max(start - NEIGHBOUR_CHARS, 0) : start]


def _character_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "symbol"


def _character_features(value: str) -> list[float]:
    classes = list(map(_character_class, value))
    class_counts = Counter(classes)
    transitions = Counter(pairwise(classes))
    length = len(value)
    num_class_changes = sum(
        count for (prev, curr), count in transitions.items() if prev != curr
    )
    num_sequential_pairs = sum(
        ord(curr) - ord(prev) in (0, 1) for prev, curr in pairwise(value)
    )
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    return [
        num_class_changes / length,
        (transitions["digit", "lower"] + transitions["digit", "upper"]) / length,
        transitions["lower", "upper"] / length,
        num_sequential_pairs / length,
        *[
            class_counts[char_class] / length
            for char_class in ("digit", "upper", "symbol")
        ],
        entropy,
        value.startswith(PROVIDER_PREFIXES),
        *[pattern.search(value) is not None for pattern in VALUE_FORMAT_PATTERNS],
    ]


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of the value covered by dictionary words, using greedy longest match."""
    lowered, covered_chars, start = value.lower(), 0, 0
    while start < len(lowered):
        lengths = range(min(LONGEST_WORD, len(lowered) - start), SHORTEST_WORD - 1, -1)
        length = next(
            (
                length
                for length in lengths
                if lowered[start : start + length] in dictionary
            ),
            0,
        )
        covered_chars, start = covered_chars + length, start + max(length, 1)
    return covered_chars / len(lowered)


def _words(text: str) -> list[str]:
    return [part.lower() for part in WORD_PART_PATTERN.findall(text)]


@lru_cache(maxsize=1024)
def _path_features(path: str) -> tuple[bool, ...]:
    return tuple(not keywords.isdisjoint(_words(path)) for keywords in PATH_WORDS)


def _context_features(left_context: str, right_context: str) -> list[float]:
    """Return same-line proximity to secret and benign keywords, and flags for adjacent syntax."""
    sides = [
        _words(left_context.rpartition("\n")[2])[::-1],
        _words(right_context.partition("\n")[0]),
    ]
    proximity = [
        next(
            (
                1 / distance
                for distance, word in enumerate(side[:NEIGHBOUR_WORDS], 1)
                if word in keywords
            ),
            0,
        )
        for side in sides
        for keywords in (SECRET_WORDS, BENIGN_WORDS)
    ]
    return [
        *proximity,
        proximity[0] - proximity[1],
        left_context.rstrip("\"' \t").endswith(("=", ":", "=>")),
        left_context.endswith(("'", '"')),
        left_context.endswith(":") and right_context.startswith("@"),
    ]
