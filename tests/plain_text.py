"""The review cleaning steps as plain loops over characters, to compare the Spark steps with."""

from itertools import groupby
from string import ascii_letters, digits


def _runs(text, belongs):
    """[(whether its characters belong, the run)] from left to right."""
    return [(inside, "".join(run)) for inside, run in groupby(text, belongs)]


def _shorten(text, zeros, mark):
    out = []
    for is_number, run in _runs(text, lambda c: c in digits):
        at = run.rfind(zeros, 1) if is_number else -1
        out.append(run if at < 0 else run[:at] + mark + run[at + len(zeros):])
    return "".join(out)


def abbreviate_numbers(text):
    return _shorten(_shorten(text, "000000", "m"), "000", "k")


def strip_html(text):
    out, at = [], 0
    while at < len(text):
        end = text.find(">", at) if text[at] == "<" else -1
        is_tag = end >= 0 and "\n" not in text[at:end]
        out.append(" " if is_tag else text[at])
        at = end + 1 if is_tag else at + 1
    return "".join(out)


def letters_only(text):
    return "".join(c if c in ascii_letters else " " for c in text)


def drop_digit_tokens(text):
    return "".join(" " if any(c.isdecimal() for c in run) else run for _, run in _runs(text, str.isspace)).strip()


def _cut_addresses(text, start, any_one):
    out, at = [], 0
    while at < len(text):
        rest = at + len(start) + any_one
        end = rest
        while end < len(text) and not text[end].isspace():
            end += 1
        found = text.startswith(start, at) and end > rest and "\n" not in text[at:rest]
        out.append(" " if found else text[at])
        at = end if found else at + 1
    return "".join(out)


def strip_urls(text):
    return _cut_addresses(_cut_addresses(text, "http", 0), "www", 1)


def drop_elongated_words(text):
    out = []
    for is_word, run in _runs(text, lambda c: c.isalnum() or c == "_"):
        if is_word and any(a == b == c for a, b, c in zip(run, run[1:], run[2:])):
            if out:
                out[-1] = out[-1].rstrip()
            run = " "
        out.append(run)
    return "".join(out)


STEPS = [abbreviate_numbers, strip_html, letters_only, drop_digit_tokens, strip_urls, drop_elongated_words]
