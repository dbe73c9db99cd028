"""Brute-force, row-at-a-time versions of the text and scoring rules.

They are deliberately simple Python over pandas rows, used by the tests to
check the Spark plans on small inputs.
"""

from __future__ import annotations

import hashlib
import json

import regex

JAVA_SPACE = " \t\n\x0b\x0c\r"
SENTENCE = regex.compile(r"[^.!?" + JAVA_SPACE + r"][^.!?]*[.!?]*")
TOKEN = regex.compile(r"[\p{L}\p{N}]+")
TERM = regex.compile(r"#?[\p{L}\p{N}_]+")


def java_split_space(text):
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def sentences(text):
    if text is None:
        return []
    return [m.rstrip(JAVA_SPACE) for m in SENTENCE.findall(text)]


def utf16_len(s):
    return len(s.encode("utf-16-le")) // 2


def tokens(sentence):
    return TOKEN.findall(sentence.lower())


def score_class(score):
    if score <= -4:
        return 0
    if score <= -1:
        return 1
    if score == 0:
        return 2
    if score <= 3:
        return 3
    return 4


def sentence_score(sentence, weights):
    return sum(weights.get(t, 0) for t in tokens(sentence))


def text_class(text, weights):
    best, best_len = 0, 0
    for s in sentences(text):
        n = utf16_len(s)
        if n > best_len:
            best, best_len = score_class(sentence_score(s, weights)), n
    return best


LABELS = {1: "negative", 2: "neutral", 3: "positive"}


def label(cls):
    return LABELS.get(cls, "UNKNOWN_SENTIMENT")


def tag_key(tag):
    k = tag.lower().lstrip("#")
    return regex.sub(r"[^\p{L}\p{N}_]+\Z", "", k)


def sha(s):
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def message_status(value):
    """(status, text, value_text) of one raw message body."""
    if value is None:
        return "malformed", None, None
    vt = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(vt)
    except ValueError:
        return "malformed", None, vt
    if not isinstance(obj, dict):
        return "malformed", None, vt
    t = obj.get("text")
    if not isinstance(t, str):
        return "no_text", None, vt
    return "ok", t, vt
