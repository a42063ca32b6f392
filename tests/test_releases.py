"""Changes between releases and listing history against plain Python."""

import csv
import datetime
import os
from collections import defaultdict

import pytest

from postalytics import schemas as S
from postalytics.plans import changes
from postalytics.streaming import jobs


def _releases(spark, folder):
    """Distinct rows of every release, in date order."""
    found = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/postal_releases.parquet").collect():
        rows = found[r.released_on]
        if r.line_no > 1 and r.line.strip():
            fields = next(csv.reader([r.line.removesuffix("\r")], delimiter=";"))
            rows.add(tuple(f or None for f in [*fields, *[""] * 6][:6]))
    return sorted(found.items())


def _history(releases):
    out = set()
    for row in set().union(*(rows for _, rows in releases)):
        start = None
        for i, (day, rows) in enumerate(releases):
            if row in rows:
                start = start or day
                if i + 1 == len(releases) or row not in releases[i + 1][1]:
                    out.add((*row, start, day, i + 1 == len(releases)))
                    start = None
    return out


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_release_change_feed(spark, scale, request):
    folder = request.getfixturevalue(scale)
    expected, releases = set(), _releases(spark, folder)
    for (_, old), (day, new) in zip(releases, releases[1:]):
        entries = defaultdict(lambda: (set(), set()))
        for side, rows in enumerate((old, new)):
            for code, name, postal, line, label, gps in rows:
                entries[code, postal, line][side].add((name, label, gps))
        for key, (before, after) in entries.items():
            if before != after:
                kind = "add" if not before else "update" if after else "remove"
                expected.add((day, *key, kind, len(before), len(after)))
    got = [tuple(r) for r in changes.release_change_feed(spark, folder).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_history_of_releases_that_arrive_late(spark, scratch_dir):
    # Invented entries: which of the releases 1 to 6 list them. Release 5 has a file without entries.
    listed = {"KEPT": [1, 2, 3, 4, 6], "BACK AGAIN": [1, 2, 4], "LATE": [3], "GONE": [1], "": [2, 3]}
    days = [None] + [datetime.date(2026, m, 1) for m in range(1, 7)]
    releases = [(days[n], {("01001", name or None, None, None, None, "1.5,2") for name, at in listed.items() if n in at}) for n in range(1, 7)]
    source, store, progress = (os.path.join(scratch_dir, n) for n in ("source", "store", "progress"))
    for arriving in ([3, 1], [4, 6], [2], [5]):
        for n in arriving:
            folder = f"{source}/released_on={days[n]}/file_name=a.csv"
            os.makedirs(folder)
            rows = [";".join(f or "" for f in row) for row in releases[n - 1][1]]
            with open(f"{folder}/part.txt", "w") as file:
                file.write("\n".join([";".join(S.RAW_COLUMNS), *rows, *rows[:1], ""]))
        jobs.run_to_completion(jobs.release_history_stream(spark, source, store, progress))
    got = [tuple(r) for r in jobs.release_history(spark, store).collect()]
    assert len(got) == 7 and set(got) == _history(releases)
