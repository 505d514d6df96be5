"""Dictionary matching of skills and ordered keyword rules for job titles."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term matches only where neither neighbour is a Latin letter, a digit or a
# basic Cyrillic letter; the ends of the text count as boundaries.
BOUNDARY = "a-z0-9а-я"
_REGEX_SPECIALS = set("\\.^$|?*+()[]{}-/#&~<>=!,:")


def _quote(term: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIALS else ch for ch in term)


def term_pattern(term: str) -> str:
    """Java regex that finds ``term`` between boundaries.

    It begins with the term itself, so that boundaries are tested only where it stands.
    """
    quoted = _quote(term)
    return f"{quoted}(?<![{BOUNDARY}]{quoted})(?![{BOUNDARY}])"


def words_pattern(words: Sequence[str]) -> str:
    """Java regex that finds each of ``words`` where it is a whole word.

    Their first letters are tested before all else, so that other words cost little.
    """
    first = "".join(sorted({word[0] for word in words}))
    return f"(?=[{first}])(?<![{BOUNDARY}])(?:{'|'.join(words)})(?![{BOUNDARY}])"


def match_skills(text: Column | str, terms: Sequence[tuple[str, str]]) -> Column:
    """Sorted distinct skills whose terms occur in ``text``.

    ``terms`` holds (term, skill) pairs.  Every term is tested on its own, so
    overlapping terms all count.  A term without other characters than those of
    ``BOUNDARY`` stands between boundaries where it is a whole word, so all such
    terms are found by one regex.  For each other term, a cheap ``contains``
    guards its regex.
    """
    t = F.col(text) if isinstance(text, str) else text
    if not terms:
        return F.array().cast("array<string>")
    skills_of = {}
    for term, skill in terms:
        skills_of.setdefault(term, []).append(skill)
    plain = {term: skills for term, skills in skills_of.items() if re.fullmatch(f"[{BOUNDARY}]+", term)}
    hits = [
        F.when(t.contains(term) & t.rlike(term_pattern(term)), F.lit(skill))
        for term, skill in terms if term not in plain
    ]
    found = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")
    if plain:
        words = F.array_distinct(F.regexp_extract_all(t, F.lit(words_pattern(list(plain))), F.lit(0)))
        skills = F.create_map(*[x for term, named in plain.items() for x in (F.lit(term), F.array(*[F.lit(skill) for skill in named]))])
        named = F.flatten(F.transform(words, lambda word: F.element_at(skills, word)))
        found = F.concat(found, F.coalesce(named, F.array().cast("array<string>")))
    return F.sort_array(F.array_distinct(found))


def classify_title(title: Column | str, rules: Sequence[tuple[str, str]], default: str = "Other") -> Column:
    """Category of the first rule whose keyword is a substring of the lower-cased title.

    ``rules`` holds (keyword, category) pairs already in priority order.
    """
    t = F.lower(F.col(title) if isinstance(title, str) else title)
    expr = None
    for keyword, category in rules:
        cond = t.contains(keyword)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(default)
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))
