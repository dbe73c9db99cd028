"""Labelled findings from which the secret scan's forest learns.

Each form is a text with one value in it and says whether such a value is a
secret.  The values are drawn from digests of the form and a counter: they are
made up, open nothing, and are the same on every machine.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

DIGITS = "0123456789"
HEX = DIGITS + "abcdef"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIXED = DIGITS + CAPITALS + CAPITALS.lower()
BASE64 = MIXED + "+/"
PASSWORD = MIXED + "!#%*+-.@"
WORDS = ("account", "before", "change", "default", "engine", "filter", "group", "handler", "index", "journal", "kernel", "letter",
         "module", "network", "option", "package", "query", "report", "server", "table", "update", "version", "window", "yellow")

#: Ways to assign a value to a name, in code, settings, requests and prose.
ASSIGNMENTS = ('{name} = "{value}"', "{name}='{value}'", "{name}={value}", "{name}: {value}", '"{name}": "{value}"', "run with --{name}={value}")
CREDENTIALS = ("token", "API_KEY", "password", "client_secret", "DB_PASSWORD", "aws_secret_access_key", "SERVICE2_ACCESS_KEY", "credentials")
PUBLIC = ("sha256", "md5", "commit", "checksum", "etag", "uuid", "order", "id", "build", "name")
PROSE = ("see {value} for more", "{value}", "it was {value}, they said", "from ({value}) on")

#: (is a secret, texts around the value, names in them, forms of the value: ``<characters lengths>`` is drawn)
FORMS = (
    (1, ASSIGNMENTS, CREDENTIALS, ("<HEX 12 16 18 20 24 32 40 64>", "<HEXCAPS 16 32 40>", "<MIXED 10 12 16 20 24 32 40 64>", "<BASE64 24 40 43>=",
                                   "<PASSWORD 8 10 12 16>", "<CODE 16 20 32>", "<UUID>", "<DIGITS 8 10 12>", "<WORD><DIGITS 3 4>!")),
    (1, PROSE, ("",), ("AKIA<CODE 16>", "ghp_<MIXED 36>", "sk_live_<MIXED 24>", "sk-<MIXED 32 48>", "xoxb-<DIGITS 12>-<MIXED 24>", "AIza<MIXED 35>",
                       "glpat-<MIXED 20>", "npm_<MIXED 36>", "eyJ<MIXED 33 60>", "<MIXED 20 24 32 40 48>", "<BASE64 40>")),
    (0, PROSE, ("",), ("<DIGITS 16 18 20>", "<HEX 16 20 32 40 64>", "<HEXCAPS 32 40>", "<UUID>", "/<WORD>/<WORD>/<WORD><DIGITS 1 2>/<WORD>",
                       "<WORD>/<WORD>-<DIGITS 1 4>/<WORD>-<WORD>", "<WORD>_<WORD>_<WORD>_<DIGITS 1 2>", "<WORD>-<WORD>-<WORD>-<DIGITS 4>",
                       "<Word><Word><Digit><Word>", "<WORD>_<WORD><DIGITS 2>_<WORD>", "20<DIGITS 2>-<DIGITS 2>-<DIGITS 2>-<WORD>-<WORD>",
                       "----------------<DIGITS 1 2>", "<BASE64 120 200 400 900>", "<BASE64 150 399>=")),
    (0, ASSIGNMENTS, PUBLIC, ("<HEX 32 40 64>", "<HEXCAPS 32 40>", "<UUID>", "<DIGITS 16 18>", "<WORD>_<WORD>_<WORD>_<DIGITS 1 2>")),
    (0, ("data:image/png;base64,{value}", "sha256-{value}", "integrity sha512 {value}"), ("",), ("<BASE64 43>=", "<BASE64 64 86>==")),
    (0, ASSIGNMENTS, CREDENTIALS, ("YOUR_<CAPS>_KEY_<DIGITS 1>", "xxxxxxxx<DIGITS 1 4>", "changeme<DIGITS 1 3>", "example-<WORD><DIGITS 1>", "<WORD>placeholder",
                                   "get_<WORD>(<WORD><DIGITS 1>)", "os.environ[<CAPS>]", "${<CAPS>_<CAPS>}", "<<WORD>-<WORD>>", "<WORD>.<WORD>.<WORD>",
                                   "<WORD><WORD>", "<WORD>_<WORD>", "<WORD>-<WORD>,")),
)
PATHS = {
    "settings": ("app/settings.py", ".env", "deploy/config.yaml", "src/server/main.go", "scripts/run.sh", "config/production.json"),
    "sample": ("tests/test_login.py", "docs/setup.md", "examples/client.js", "demo/config.yaml", "spec/fixtures/user.json", "config.sample.env"),
}
CHARACTERS = {"DIGITS": DIGITS, "HEX": HEX, "HEXCAPS": HEX.upper(), "MIXED": MIXED, "BASE64": BASE64, "PASSWORD": PASSWORD, "CODE": CAPITALS + "234567"}
DRAWN = re.compile(r"<(\w+)((?: \d+)*)>")
#: Values of each form.
COPIES = 60


class Draw:
    """Choices that are always the same for a seed."""

    def __init__(self, seed: str):
        self.bytes = iter(hashlib.shake_256(seed.encode()).digest(4096))

    def one(self, of: Sequence[str]) -> str:
        return of[(next(self.bytes) * 256 + next(self.bytes)) % len(of)]

    def part(self, match: re.Match) -> str:
        kind, lengths = match.group(1), match.group(2).split()
        if kind in CHARACTERS:
            return "".join(self.one(CHARACTERS[kind]) for _ in range(int(self.one(lengths))))
        if kind == "UUID":
            return "-".join("".join(self.one(HEX) for _ in range(n)) for n in (8, 4, 4, 4, 12))
        if kind == "Digit":
            return self.one(DIGITS)
        word = self.one(WORDS)
        return {"WORD": word, "CAPS": word.upper(), "Word": word.capitalize()}[kind]


def labelled_texts() -> Iterator[tuple[str, int, int, int, str]]:
    """Texts with one value each, where it starts and ends, 1 if it is a secret, else 0, and the path it comes from.

    A value assigned to a credential's name is a sample, not a secret, where the
    path is that of tests or examples; a key in a service's own form is a secret anywhere.
    """
    for label, around, names, values in FORMS:
        for value in values:
            for copy in range(COPIES):
                draw = Draw(f"{label} {names[0]} {value} {copy}")
                before, after = draw.one(around).replace("{name}", draw.one(names)).split("{value}")
                drawn = DRAWN.sub(draw.part, value)
                # Every other text also uses the words elsewhere.
                after += "\n" + " ".join(WORDS) if copy % 2 else ""
                kind = ("", "settings", "", "sample")[copy % 4]
                path = draw.one(PATHS[kind]) if kind else ""
                is_secret = label and not (kind == "sample" and names[0])
                yield before + drawn + after, len(before), len(before) + len(drawn), int(is_secret), path
