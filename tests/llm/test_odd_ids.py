"""Documents with null or repeated ids get the results that the operators state."""

from __future__ import annotations

from pyspark.sql import functions as F

from regpanel.llm import jobs
from regpanel.llm.decontamination import find_contamination
from regpanel.llm.line_dedup import drop_repeated_lines
from regpanel.llm.packing import pack_documents
from regpanel.llm.secret_scan import find_secrets
from regpanel.llm.simhash import near_duplicates

from .corpus import prose

LINE = "a line that several documents hold"
ROWS = [(None, LINE), (None, None), (5, LINE), (5, LINE), (3, LINE + "\nown words"), (9, prose(3, 60))]


def test_null_and_repeated_ids(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string")
    kept = sorted(((r.doc_id or 0, r.text) for r in drop_repeated_lines(table).collect()))
    assert kept == sorted([(0, ""), (0, ""), (5, ""), (5, ""), (3, LINE + "\nown words"), (9, prose(3, 60))])
    without_ids = [(None, LINE + f"\n{n % 3} other words here", "x") for n in range(9)]
    clashing = spark.createDataFrame(without_ids, "doc_id long, text string, owner string").withColumn("OWN", F.lit(1))
    kept = drop_repeated_lines(clashing).collect()
    assert {r.owner for r in kept} == {"x"} and {r.OWN for r in kept} == {1}
    assert len({r.text for r in kept if LINE in r.text}) == 1 and len({r.text for r in kept}) == 3
    groups = near_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 5), (3, 3), (5, 5), (5, 5), (9, 9)]
    benchmark = spark.createDataFrame([(None, LINE), (1, None)], "item_id long, text string")
    found = find_contamination(table, benchmark).collect()
    assert sorted((r.doc_id or 0, len(r.spans), r.item_ids) for r in found) == [
        (0, 0, []), (0, 1, []), (3, 1, []), (5, 1, []), (5, 1, []), (9, 0, []),
    ]
    assert find_secrets(table).count() == len(ROWS)
    pieces = pack_documents(table, jobs.tokenizer_file("word_bpe_49k.json").decode()).collect()
    assert sorted(r.doc_id or 0 for r in pieces) == [0, 0, 3, 5, 5, 9]
