"""One run of each rollup job over a morning at two shops, and what its purge leaves.

The job's clock stands at 11:10 and its run log is empty, so it works on the windows 10:00-10:30 and
10:30-11:00. All transactions are made up for the test.
"""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.jobs_support import DAYS30, MIN, NOW, T0, combination_items, facet_entries, make_job, remaining_times, txn
from winroll.functions.instants import to_micros

SECOND = timedelta(seconds=1)

# Harbour sells at the till and online, Station only at the till; Station's terminal sends no card country.
MORNING = [
    txn(T0 - SECOND, "harbour", "SEK", "POS", "SE", "SE", "NEW"),
    txn(T0 + 3 * MIN, "harbour", "SEK", "POS", "SE", "NO", "NEW"),
    txn(T0 + 4 * MIN, "harbour", "SEK", "POS", "DK", "NO", "RETURNING"),
    txn(T0 + 12 * MIN, "harbour", "SEK", "ECOM", None, "SE", None),
    txn(T0 + 17 * MIN, "harbour", "EUR", "ECOM", "FI", None, None),
    txn(T0 + 30 * MIN, "station", "SEK", "POS", "SE", None, "NEW"),
    txn(T0 + 48 * MIN, "station", "SEK", "POS", "SE", None, "NEW"),
    txn(T0 + 52 * MIN, "station", "SEK", "POS", None, None, None),
    txn(T0 + 60 * MIN + SECOND, "station", "SEK", "POS", "SE", None, "NEW"),
]


def test_facet_documents_of_a_morning(spark, tmp_path):
    job = make_job(spark, tmp_path, MORNING, kind="facet")
    result = job.run(spark, NOW)
    documents = job.read_results(spark)
    assert facet_entries(documents) == {
        ("10:00", "harbour", "SEK", "POS", (("DK", 1), ("SE", 1)), (("NO", 2),), (("NEW", 1), ("RETURNING", 1))),
        ("10:00", "harbour", "SEK", "ECOM", None, (("SE", 1),), None),
        ("10:00", "harbour", "EUR", "ECOM", (("FI", 1),), None, None),
        ("10:00", "station", "SEK", "POS", (("SE", 1),), None, (("NEW", 1),)),
        ("10:30", "station", "SEK", "POS", (("SE", 2),), None, (("NEW", 2),)),
    }
    # One document for each window, shop and currency, whatever its channels.
    assert documents.count() == 4
    assert result.windows == 2 and result.last_active_us == to_micros(T0 + 30 * MIN)


def test_combination_documents_of_a_morning(spark, tmp_path):
    job = make_job(spark, tmp_path, MORNING)
    job.run(spark, NOW)
    assert combination_items(job.read_results(spark)) == {
        ("10:00", "harbour", "cha:POS,cur:SEK,sloc:SE,sty:NEW,cic:NO", 1),
        ("10:00", "harbour", "cha:POS,cur:SEK,sloc:DK,sty:RETURNING,cic:NO", 1),
        ("10:00", "harbour", "cha:ECOM,cur:SEK,cic:SE", 1),
        ("10:00", "harbour", "cha:ECOM,cur:EUR,sloc:FI", 1),
        ("10:00", "station", "cha:POS,cur:SEK,sloc:SE,sty:NEW", 1),
        ("10:30", "station", "cha:POS,cur:SEK,sloc:SE,sty:NEW", 2),
        ("10:30", "station", "cha:POS,cur:SEK", 1),
    }


def test_source_without_some_columns(spark, tmp_path):
    job = make_job(spark, tmp_path, MORNING[1:3], kind="facet", drop=("cic", "sty"))
    job.run(spark, NOW)
    assert facet_entries(job.read_results(spark)) == {("10:00", "harbour", "SEK", "POS", (("DK", 1), ("SE", 1)), None, None)}


@pytest.mark.parametrize("kind", ["facet", "combination"])
def test_nothing_to_do(spark, tmp_path, kind):
    job = make_job(spark, tmp_path, [MORNING[0], MORNING[-1]], kind=kind)
    result = job.run(spark, NOW)
    assert job.read_results(spark).count() == 0
    assert result.last_active_us is None and result.purge_cutoff_us is None
    assert len(remaining_times(spark, job.source_path)) == 2


def test_purge_reaches_to_the_start_of_the_last_window_with_rows(spark, tmp_path):
    # The run log ends at 10:07, so the closed windows are 10:07-10:37 and 10:37-11:07, which is empty.
    cutoff = T0 + 7 * MIN - DAYS30
    old = [txn(cutoff - 3 * DAYS30), txn(cutoff - SECOND, "harbour"), txn(cutoff, "station"), txn(cutoff + SECOND, "station")]
    job = make_job(spark, tmp_path, [*old, txn(None, "harbour"), MORNING[3]], checkpoint=T0 + 7 * MIN)
    result = job.run(spark, NOW)
    assert result.windows == 2 and result.purge_cutoff_us == to_micros(cutoff)
    assert remaining_times(spark, job.source_path) == [cutoff + SECOND, T0 + 12 * MIN, None]


def test_half_open_windows_ignore_a_row_at_the_last_end(spark, tmp_path):
    job = make_job(spark, tmp_path, [txn(T0 + 60 * MIN, "harbour"), txn(T0 - 2 * DAYS30)], closed="left")
    assert job.run(spark, NOW).purge_cutoff_us is None
    assert len(remaining_times(spark, job.source_path)) == 2
