"""English Snowball (Porter2) stemmer for lower-case ASCII words.

A small per-word helper, written from the published description of the
algorithm (regions R1/R2, steps 0 to 5, exceptional forms). It is called from
an Arrow-batched pandas UDF (:mod:`bramble.functions.stem`), never row by row.
"""

from __future__ import annotations

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = frozenset("cdeghkmnrt")

# Words with a fixed stem, checked before any step.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos", "bias": "bias",
    "andes": "andes",
}
# Words left alone once step 1a has run.
AFTER_1A_INVARIANT = frozenset(["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"])
# Prefixes that fix R1 right after them.
R1_PREFIXES = ("gener", "commun", "arsen")

STEP2 = [
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"), ("iveness", "ive"),
    ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"), ("entli", "ent"), ("ation", "ate"),
    ("alism", "al"), ("aliti", "al"), ("ousli", "ous"), ("iviti", "ive"), ("fulli", "ful"),
    ("enci", "ence"), ("anci", "ance"), ("abli", "able"), ("izer", "ize"), ("ator", "ate"),
    ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
]
STEP3 = [
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
]
STEP4 = [
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous", "ive",
    "ize", "ion", "al", "er", "ic",
]


def _is_vowel(word: str, i: int) -> bool:
    return word[i] in VOWELS


def _region_start(word: str, start: int) -> int:
    """Position after the first non-vowel that follows a vowel, at or after ``start``."""
    for i in range(start + 1, len(word)):
        if not _is_vowel(word, i) and _is_vowel(word, i - 1):
            return i + 1
    return len(word)


def _regions(word: str) -> tuple[int, int]:
    r1 = None
    for prefix in R1_PREFIXES:
        if word.startswith(prefix):
            r1 = len(prefix)
            break
    if r1 is None:
        r1 = _region_start(word, 0)
    r2 = _region_start(word, r1) if r1 < len(word) else len(word)
    return r1, r2


def _ends_short_syllable(word: str) -> bool:
    n = len(word)
    if n >= 3:
        a, b, c = word[n - 3], word[n - 2], word[n - 1]
        if a not in VOWELS and b in VOWELS and c not in VOWELS and c not in "wxY":
            return True
    if n == 2:
        return word[0] in VOWELS and word[1] not in VOWELS
    return False


def _is_short(word: str, r1: int) -> bool:
    return r1 >= len(word) and _ends_short_syllable(word)


def _step1a(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith("ied") or word.endswith("ies"):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("us") or word.endswith("ss"):
        return word
    if word.endswith("s"):
        if any(ch in VOWELS for ch in word[:-2]):
            return word[:-1]
    return word


def _step1b(word: str, r1: int) -> str:
    for suffix in ("eedly", "eed"):
        if word.endswith(suffix):
            if len(word) - len(suffix) >= r1:
                return word[: -len(suffix)] + "ee"
            return word
    for suffix in ("ingly", "edly", "ing", "ed"):
        if word.endswith(suffix):
            stem = word[: -len(suffix)]
            if not any(ch in VOWELS for ch in stem):
                return word
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if stem.endswith(DOUBLES):
                return stem[:-1]
            if _is_short(stem, r1):
                return stem + "e"
            return stem
    return word


def _step1c(word: str) -> str:
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        return word[:-1] + "i"
    return word


def _step2(word: str, r1: int) -> str:
    for suffix, repl in STEP2:
        if word.endswith(suffix):
            start = len(word) - len(suffix)
            if start < r1:
                return word
            if suffix == "ogi":
                return word[:start] + repl if start > 0 and word[start - 1] == "l" else word
            if suffix == "li":
                return word[:start] if start > 0 and word[start - 1] in LI_ENDINGS else word
            return word[:start] + repl
    return word


def _step3(word: str, r1: int, r2: int) -> str:
    for suffix, repl in STEP3:
        if word.endswith(suffix):
            start = len(word) - len(suffix)
            if start < r1:
                return word
            if suffix == "ative" and start < r2:
                return word
            return word[:start] + repl
    return word


def _step4(word: str, r2: int) -> str:
    for suffix in STEP4:
        if word.endswith(suffix):
            start = len(word) - len(suffix)
            if start < r2:
                return word
            if suffix == "ion":
                return word[:start] if start > 0 and word[start - 1] in "st" else word
            return word[:start]
    return word


def _step5(word: str, r1: int, r2: int) -> str:
    n = len(word)
    if word.endswith("e"):
        if n - 1 >= r2:
            return word[:-1]
        if n - 1 >= r1 and not _ends_short_syllable(word[:-1]):
            return word[:-1]
        return word
    if word.endswith("l") and n - 1 >= r2 and n >= 2 and word[-2] == "l":
        return word[:-1]
    return word


def stem(word: str) -> str:
    """Porter2 stem of one lower-case word."""
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    if word.startswith("'"):
        word = word[1:]
    # Mark consonant-like y: at the start, or after a vowel.
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
    word = "".join(chars)
    r1, r2 = _regions(word)
    # Step 0: possessive apostrophes.
    for suffix in ("'s'", "'s", "'"):
        if word.endswith(suffix):
            word = word[: -len(suffix)]
            break
    word = _step1a(word)
    if word in AFTER_1A_INVARIANT:
        return word
    word = _step1b(word, r1)
    word = _step1c(word)
    word = _step2(word, r1)
    word = _step3(word, r1, r2)
    word = _step4(word, r2)
    word = _step5(word, r1, r2)
    return word.replace("Y", "y")
