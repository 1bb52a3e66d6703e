"""Placements against a plain matching that lets students apply one after another."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from compare import diff
from rollcall.plans import schools
from rollcall.sources.tables import read_table, read_twentieth_day


def plain_match(applications: list, snapshot: list) -> list:
    grade = lambda r: (r["grade_level"] or "").strip(" ").upper().lstrip("0")
    seats = defaultdict(set)
    for r in snapshot:
        seats[r["school_year"] + 1, grade(r), r["attending_school_key"]].add(r["student_key"])
    latest = {}
    for r in sorted(applications, key=lambda r: (r["submitted_ts"], r["application_id"])):
        if grade(r) in ("K", "9"):
            latest[r["school_year"], grade(r), r["student_key"], r["school_key"]] = r
    wishes = defaultdict(list)
    for (year, g, student, _), r in latest.items():
        if (r["status"] or "").upper() != "WITHDRAWN":
            wishes[year, g, student].append(((r["choice_rank"] is None, r["choice_rank"] or 0, r["application_id"]), r["school_key"], r["choice_rank"]))
    held, left = defaultdict(list), {s: sorted(w) for s, w in wishes.items()}
    waiting = list(left)
    while waiting:
        student = waiting.pop()
        if not left[student]:
            continue
        _, school, rank = left[student].pop(0)
        number = hashlib.sha256(f"{student[2]}-{school}-{student[0]}".encode()).hexdigest()
        place = held[(*student[:2], school)]
        place.append((number, student, rank))
        place.sort()
        if len(place) > len(seats[(*student[:2], school)]):
            waiting.append(place.pop()[1])
    placed = {student: (school[2], rank) for school, place in held.items() for _, student, rank in place}
    return [(*student, *placed.get(student, (None, None))) for student in wishes]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_places_equal_those_of_applying_one_after_another(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = plain_match(read_table(spark, base, "applications").collect(), read_twentieth_day(spark, base).collect())
    got = [tuple(r) for r in schools.admissions_match(spark, base).collect()]
    assert diff(got, want) == ""
    assert any(row[3] is None for row in got) and any(row[3] is not None for row in got)
