"""The search language that readers type.

``type:feeds``, ``type:stats``, ``feed:name``, ``feed:"a name"`` and
``status:unread`` set what is asked for; the rest of a text is the search.
A search joins operands by ``NOT``, ``AND`` and ``OR`` (upper-case; the first
binds tightest, equal ones go from left to right). An operand is a search in
parentheses, or adjacent words and ``"phrases"`` that must all occur; ``*``
after one lets its last word begin longer ones.

A parsed search is a list of phrases and a program in postfix order: a number
of 0 or more stands for whether that phrase occurs, and :data:`AND`, :data:`OR`
and :data:`NOT` join the two results before them.
"""

from __future__ import annotations

import re
from dataclasses import replace
from typing import NamedTuple

from .match import Match, Phrase, all_of, any_of, but_not, phrase

AND, OR, NOT = -1, -2, -3
_JOINS = {"OR": OR, "AND": AND, "NOT": NOT}
_STRENGTH = {OR: 1, AND: 2, NOT: 3}

_BLANK = r"[ \t\n\v\f\r]"
_WORD = re.compile(r'feed:"[^"]*"|[^ \t\n\v\f\r]+')
_TOKEN = re.compile(
    rf'{_BLANK}*(?:(?P<mark>[()*])|"(?P<phrase>(?:[^"]|"")*)"|(?P<word>(?:[0-9A-Za-z_]|[^\x00-\x7f])+)){_BLANK}*'
)


class Request(NamedTuple):
    """What one typed text asks for. ``kind`` is ``articles``, ``feeds`` or ``stats``."""

    kind: str
    status: str
    feed: str
    search: str


def parse_request(text: str | None) -> Request:
    """Split the directives off ``text``; of repeated ones the last counts.

    An unknown type means articles and an unknown status all of them. The
    search of ``feeds`` and ``stats`` is ignored; ``""`` and ``"*"`` ask for
    recently read articles, so both become ``""``.
    """
    said = {"type:": "articles", "status:": "all", "feed:": ""}
    rest = []
    for word in _WORD.findall(text or ""):
        name = next((name for name in said if word.startswith(name)), None)
        if name is None:
            rest.append(word)
        else:
            said[name] = word[len(name):]
    if said["type:"] in ("feeds", "stats"):
        return Request(said["type:"], "all", "", "")
    status = said["status:"] if said["status:"] in ("starred", "read", "unread") else "all"
    search = " ".join(rest)
    return Request("articles", status, said["feed:"].removeprefix('"').removesuffix('"'), "" if search == "*" else search)


def parse_search(text: str) -> tuple[list[Phrase], list[int]]:
    """(phrases, program) of a search; ``ValueError`` says what is wrong with it."""
    phrases: list[Phrase] = []
    program: list[int] = []
    waiting: list[int | None] = []  # joins whose right side is not complete; None for "("
    operand = "first"  # what may go on: "first" an operand must come, "words" more words may, "closed" neither
    place = 0

    def finish(strength: int) -> None:
        while waiting and waiting[-1] is not None and _STRENGTH[waiting[-1]] >= strength:
            program.append(waiting.pop())

    while place < len(text):
        token = _TOKEN.match(text, place)
        if token is None:
            raise ValueError(f"unexpected {text[place:place + 20]!r}")
        place = token.end()
        mark, word = token["mark"], token["word"]
        if mark == "(":
            if operand != "first":
                raise ValueError("a join is missing before '('")
            waiting.append(None)
        elif mark == ")":
            if operand == "first":
                raise ValueError("nothing before ')'")
            finish(0)
            if not waiting:
                raise ValueError("')' without '('")
            waiting.pop()
            operand = "closed"
        elif mark == "*":
            if operand != "words" or phrases[-1].prefix:
                raise ValueError("'*' must follow a word or phrase")
            phrases[-1] = replace(phrases[-1], prefix=True)
        elif word in _JOINS:
            if operand == "first":
                raise ValueError(f"nothing before {word}")
            finish(_STRENGTH[_JOINS[word]])
            waiting.append(_JOINS[word])
            operand = "first"
        else:
            if operand == "closed":
                raise ValueError("a join is missing after ')'")
            phrases.append(phrase(word if word is not None else token["phrase"].replace('""', '"')))
            program.append(len(phrases) - 1)
            if operand == "words":
                program.append(AND)
            operand = "words"
    if operand == "first":
        raise ValueError("an operand is missing at the end")
    finish(0)
    if waiting:
        raise ValueError("'(' without ')'")
    return phrases, program


def match_of(text: str) -> Match:
    """The match tree of a typed search, for use wherever a match is wanted."""
    phrases, program = parse_search(text)
    done: list[Match] = []
    for step in program:
        if step >= 0:
            done.append(phrases[step])
        else:
            right, left = done.pop(), done.pop()
            done.append({AND: all_of, OR: any_of, NOT: but_not}[step](left, right))
    return done[0]
