"""Synthetic labelled findings to bootstrap secret detection until a team has reviewed its own.

All values come from a seeded random generator; none is a real credential.
"""

import base64
import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ALPHANUMERIC = string.ascii_letters + string.digits
UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
URL_SAFE = ALPHANUMERIC + "-_"
HEX = "0123456789abcdef"

# The prefix, alphabet and remaining length of provider-issued credentials.
PROVIDER_TOKEN_FORMATS = [
    ("AKIA", UPPER_ALPHANUMERIC, 16),
    ("AIza", URL_SAFE, 35),
    ("eyJ", URL_SAFE, 120),
    ("ghp_", ALPHANUMERIC, 36),
    ("glpat-", URL_SAFE, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", ALPHANUMERIC, 48),
    ("sk_live_", ALPHANUMERIC, 24),
    ("xoxb-", ALPHANUMERIC + 5 * string.digits + "----", 50),
]

SECRET_NAMES = "token password secret api_key apiKey access_token client_secret DB_PASSWORD".split()
BENIGN_NAMES = (
    "commit sha256 md5 checksum etag request_id build digest public_key key_id".split()
)
ASSIGNMENT_TEMPLATES = [
    '{} = "{{}}"',
    "{}={{}}",
    "{}: {{}}",
    '"{}": "{{}}",',
    "export {}='{{}}'",
]
MENTION_TEMPLATES = ["{} {{}}", "the {} is {{}}."]
PATHS = [
    "",
    "",
    "web",
    "forum/post",
    "src/app.py",
    "config/settings.yml",
    ".env",
    "docs/setup.md",
]
PATHS += ["tests/test_login.py"]
GENERATED_PATHS = ["package-lock.json", "go.sum", "dist/app.min.js", "CHANGELOG"]


class _ExampleGenerator:
    """Generates synthetic values and the lines of text that contain them."""

    def __init__(self, words: Sequence[str], seed: int):
        self.words = words
        self.random = random.Random(seed)

    def pick(self, *choices: str) -> str:
        return self.random.choice(choices)

    def letters(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.random.choices(alphabet, k=self.random.choice(lengths)))

    def some_words(self, min_words: int, max_words: int) -> list[str]:
        return self.random.choices(
            self.words, k=self.random.randint(min_words, max_words)
        )

    def issued(self) -> str:
        prefix, alphabet, length = self.random.choice(PROVIDER_TOKEN_FORMATS)
        return prefix + self.letters(alphabet, length)

    def digest(self) -> str:
        return self.letters(self.pick(HEX, HEX, HEX.upper()), 20, 24, 32, 40, 64)

    def unique_id(self) -> str:
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def noise(self) -> str:
        encoded = base64.b64encode(
            self.random.randbytes(self.random.randint(18, 64))
        ).decode()
        return self.pick(encoded, self.letters(ALPHANUMERIC, 24, 32, 40, 64))

    def password(self) -> str:
        weak_password = self.pick(*self.some_words(1, 1)) + self.letters(
            string.digits, 1, 2, 4
        )
        alphabet = self.pick(
            ALPHANUMERIC,
            ALPHANUMERIC + "!#&*",
            UPPER_ALPHANUMERIC,
            UPPER_ALPHANUMERIC.lower(),
        )
        random_password = self.letters(alphabet, 10, 12, 16, 20, 32)
        return self.pick(
            random_password,
            random_password,
            weak_password,
            weak_password.title() + self.pick("!", "#", ""),
        )

    def key_block(self) -> str:
        pem_label = self.pick("RSA ", "EC ", "") + "PRIVATE KEY"
        body = base64.encodebytes(
            self.random.randbytes(self.random.randint(48, 400))
        ).decode()
        return f"-----BEGIN {pem_label}-----\n{body}-----END {pem_label}-----"

    def identifier(self) -> str:
        numeric_suffix = [self.letters(string.digits, 1, 4)]
        words = self.some_words(3, 5) + self.random.choice([[], numeric_suffix])
        joined = self.pick("_", "-", "/", ".").join(words)
        return self.pick(
            joined, joined, "_".join(words).upper(), "".join(map(str.title, words))
        )

    def foreign_word(self) -> str:
        syllable_range = range(self.random.randint(3, 9))
        syllables = [
            self.letters("bcdghlmnrstvz", 1, 1, 2) + self.pick(*"aeiou")
            for _ in syllable_range
        ]
        return self.pick(
            "".join(syllables),
            "".join(syllables).title(),
            "".join(syllables) + syllables[0].title(),
        )

    def number(self) -> str:
        return self.letters(
            self.pick(string.digits, 3 * string.digits + "-"), 16, 18, 20, 24
        )

    def ruler(self) -> str:
        return self.pick(*"-_+/") * self.random.randint(16, 80)

    def placeholder(self) -> str:
        name = "_".join(self.some_words(1, 3))
        masked = self.pick(*"xX*0") * self.random.randint(6, 40)
        template_vars = [f"${{{name.upper()}}}", f"<{name}>", f"{{{{{name}}}}}"]
        dummy_values = [masked, f"your_{name}_here", name, name.title()]
        return self.pick(
            *template_vars, f"config.{name}", f"{name}()", *dummy_values, "os.environ["
        )

    def naming(self, names: Sequence[str], templates: Sequence[str]) -> str:
        name = self.pick(*names)
        return self.pick(*templates).format(self.pick(name, name, name.upper()))

    def findings(self) -> list[tuple[str, str, bool]]:
        """Return one (line template, value, label) tuple for each category of finding."""
        secret_assignment = self.naming(SECRET_NAMES, ASSIGNMENT_TEMPLATES)
        secret_mention = self.pick(
            self.naming(SECRET_NAMES, MENTION_TEMPLATES), "Authorization: Bearer {}"
        )
        benign_context = self.naming(
            BENIGN_NAMES, ASSIGNMENT_TEMPLATES + MENTION_TEMPLATES
        )
        neutral_context = self.pick(
            "{}", "{}", self.naming(self.some_words(1, 1), ASSIGNMENT_TEMPLATES)
        )
        connection_url = "postgres://{}:{{}}@{}.example/db".format(
            *self.some_words(2, 2)
        )
        return [
            (
                self.pick(
                    secret_assignment, secret_mention, neutral_context, benign_context
                ),
                self.issued(),
                True,
            ),
            (
                self.pick(secret_assignment, secret_assignment, secret_mention),
                self.digest(),
                True,
            ),
            (
                self.pick(secret_assignment, secret_mention, neutral_context),
                self.noise(),
                True,
            ),
            (
                self.pick(secret_assignment, secret_assignment, connection_url),
                self.password(),
                True,
            ),
            (secret_assignment, self.pick(self.unique_id(), self.key_block()), True),
            ("\n{}\n", self.key_block(), True),
            (
                self.pick(benign_context, neutral_context),
                self.pick(self.digest(), self.unique_id()),
                False,
            ),
            (
                self.pick(benign_context, "data:image/png;base64,{}"),
                self.noise(),
                False,
            ),
            (
                self.pick(
                    secret_assignment, secret_mention, benign_context, neutral_context
                ),
                self.identifier(),
                False,
            ),
            (
                self.pick(secret_assignment, secret_mention, neutral_context),
                self.foreign_word(),
                False,
            ),
            (
                self.pick(secret_mention, benign_context, neutral_context),
                self.pick(self.number(), self.ruler()),
                False,
            ),
            (
                self.pick(secret_assignment, secret_assignment, connection_url),
                self.placeholder(),
                False,
            ),
        ]

    def row(
        self, template: str, value: str, is_secret: bool, paths: Sequence[str] = PATHS
    ) -> dict:
        prefix, suffix = template.split("{}")
        prefix = " ".join([*self.some_words(0, 5), prefix])
        text = prefix + value + " ".join([suffix, *self.some_words(0, 5)])
        span = {"start": len(prefix), "end": len(prefix) + len(value)}
        return {"text": text, "path": self.pick(*paths), **span, "is_secret": is_secret}


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: frozenset[str],
    rows_per_category: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Generate secrets and hard negatives: ``text``, ``path``, ``start``, ``end``, ``is_secret``."""
    generator = _ExampleGenerator(sorted(dictionary), seed)
    rows = []
    for _ in range(rows_per_category):
        rows += [generator.row(*finding) for finding in generator.findings()]
        rows.append(generator.row("{}", generator.noise(), False, GENERATED_PATHS))
    return spark.createDataFrame(pa.Table.from_pylist(rows))
