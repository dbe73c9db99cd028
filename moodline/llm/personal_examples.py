"""Labelled texts from which the tagger of personal data learns.

All names, numbers and addresses are made up, drawn from a fixed seed.
"""

from __future__ import annotations

import random
import re
import string

KINDS = ("email", "ip", "card", "phone")

SYLLABLES = "an ba cion de el er fra ge heit in ka lo ment no ou per que ri sta ti un ver wo zu éa ñor über".split()

#: Values of each kind; ``<9>`` stands for a digit, ``<name>`` for a word, and so on.
PERSONAL = {
    "email": (
        "<name>.<9><9>@<name>.com", "<name>@<name>.<name>.org", "<name> (at) <name> (dot) com", "<name>[at]<name>[dot]net", "<name> at <name> dot com",
        "<name>.<name> [at] <name>.org", "<name> @ <name>.com", "<name>(at)<name>.de", "<name><9> dot <name> at <name> dot org",
    ),
    "ip": ("<byte>.<byte>.<byte>.<byte>", "<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>", "<hex4>:<hex4>::<hex4>", "<byte>[.]<byte>[.]<byte>[.]<byte>"),
    "card": ("<9*16>", "<9*4> <9*4> <9*4> <9*4>", "<9*4>-<9*4>-<9*4>-<9*4>", "<9*4>.<9*4>.<9*4>.<9*4>", "<9*4> <9*6> <9*5>"),
    "phone": (
        "+<9> (<9*3>) <9*3>-<9*4>", "+<9*2> <9*3> <9*7>", "(<9*3>) <9*3>-<9*4>", "<9*3>-<9*3>-<9*4>", "<9*3>.<9*3>.<9*4>", "0<9*3> <9*6>", "00<9*2> <9*2> <9*7>",
        "0<9*3>/<9*6>",
    ),
}
#: Numbers and signs that say nothing about a person.
PUBLIC = (
    "version <9>.<9>", "<9>.<9>.<9*2>", "20<9*2>-0<9>-1<9>", "1<9>:<9*2>", "1<9>:<9*2>:<9*2>", "$<9>,<9*3>.<9*2>", "<9*2>%", "20<9*2>", "<9*3>", "<9>", "<9*5>",
    'token = "<hex40>"', "<hex8>-<hex4>-<hex4>-<hex4>-<hex12>", "<hex64>", "<9*2> - <9*2>", "<9*3>,<9*3>,<9*3>", "ISO <9*4>-<9>", "No. <9*4>", "<9*2>.<9*2>.20<9*2>",
    "CC BY-NC <9>.0", "License, Version 2.0", "<name><9*2>", "<9> x <9>", "@<name>", "a dot at the end", "the dot", "look at <9*2>", "<9>.<9*5>", "(<9>)", "<9*6>",
    "const x<9> = <9*3>;", "<9*2>/<9*2>/<9*2>", "#<9*4>", "<name>-<9*4>-<9*2>", "Copyright (c) 20<9*2>", "<9*2>°",
)
#: What may stand around a value.
AROUND = (" {} ", " {} ", " {} ", ", {}, ", ": {}. ", "\n{}\n", " ({}) ", " | {} | ", "*** {}### ", " {}!! ", ' "{}" ', " {}; ", " <{}> ")


def _word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def _fill(rng: random.Random, form: str) -> str:
    def part(match: re.Match) -> str:
        what = match.group(1)
        if what[0] == "9":
            return "".join(rng.choice(string.digits) for _ in range(int(what[2:] or 1)))
        if what.startswith("hex"):
            return "".join(rng.choice("0123456789abcdef") for _ in range(int(what[3:])))
        return str(rng.randrange(256)) if what == "byte" else re.sub("[^a-z]", "", _word(rng)) or "an"

    return re.sub(r"<(9(?:\*\d+)?|hex\d+|byte|name)>", part, form)


def labelled_texts(count: int = 2000, seed: int = 11) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Texts with the kind (as in ``KINDS``), start and end of each span; half of the values are public."""
    rng, out = random.Random(seed), []
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += " ".join(_word(rng).capitalize() if rng.random() < 0.15 else _word(rng) for _ in range(rng.randint(0, 7)))
            kind = rng.randrange(2 * len(KINDS))
            personal = kind < len(KINDS)
            before, after = rng.choice(AROUND).split("{}")
            value = _fill(rng, rng.choice(PERSONAL[KINDS[kind]] if personal else PUBLIC))
            if personal:
                spans.append((kind, len(text + before), len(text + before + value)))
            text += before + value + after
        text += " ".join(_word(rng) for _ in range(rng.randint(0, 5)))
        out.append((text.upper() if rng.random() < 0.1 and len(text.upper()) == len(text) else text, spans))
    return out
