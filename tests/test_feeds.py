"""Delimited feed records, keys and duplicate marking."""

import collections

import pandas as pd
from pyspark.sql import functions as F

from conftest import lines_of
from intakeflow.operators.dedupe import mark_first
from intakeflow.operators.keys import join_key, key_by_positions
from intakeflow.plans import feeds
from intakeflow.sources.lines import read_feed_records

F1 = ["1|east|10", "2|east|20", "1|east|30", "1|east|10", "1|East|40", "a_b|c|50", "a|b_c|60", "3||", "3||70"]


def _keyed(spark, lines):
    recs = read_feed_records(lines_of(spark, {"/landing/elig/data/x.dat/x.dat": lines}))
    return key_by_positions(recs, "|", [0, 1])


def test_f1_survivors_and_duplicates(spark):
    marked = mark_first(_keyed(spark, F1), ["file_name", "key"], ["line_no"])
    dups = sorted((r.line_no, r.record) for r in marked.filter("is_duplicate").collect())
    assert dups == [(3, "1|east|30"), (4, "1|east|10"), (9, "3||70")]
    assert marked.filter("not is_duplicate").count() == 6


def test_f1_joined_key_collides(spark):
    keyed = _keyed(spark, F1).withColumn("jk", join_key("key"))
    marked = mark_first(keyed, ["file_name", "jk"], ["line_no"])
    assert marked.filter("is_duplicate").count() == 4
    assert marked.filter("is_duplicate and record = 'a|b_c|60'").count() == 1


def test_short_row_quarantined(spark):
    keyed = _keyed(spark, F1 + ["9", ""])
    short = sorted(r.record for r in keyed.filter(F.col("key").isNull()).collect())
    assert short == ["", "9"]
    assert keyed.filter(F.col("key").isNull()).select("n_fields").distinct().collect()[0][0] == 1


def test_trailing_empty_field_is_a_key_part(spark):
    keyed = key_by_positions(read_feed_records(lines_of(spark, {"f": ["a;b;;;", "a;b;;;\r"]})), ";", [0, 4])
    keys = [tuple(r.key) for r in keyed.orderBy("line_no").collect()]
    assert keys == [("a", ""), ("a", "")]


def _brute_feed_ranks(pdf):
    layout = {"elig": ("|", [0, 1]), "pay": (",", [1]), "prov": ("\t", [0, 3]), "rxc": (";", [0, 3, 4])}
    pdf = pdf.drop_duplicates(["file_name", "line_no"])
    rows = []
    for r in pdf.itertuples():
        feed = r.file_name.split("/")[2]
        d, ps = layout[feed]
        rec = r.line[:-1] if r.line.endswith("\r") else r.line
        fs = rec.split(d)
        if len(fs) > max(ps):
            rows.append((feed, tuple(fs[p] for p in ps), r.file_mtime, r.file_name, r.line_no))
    rows.sort(key=lambda t: (t[2], t[3], t[4]))
    seen = collections.Counter()
    out = {}
    for feed, key, _, fn, ln in rows:
        seen[(feed, key)] += 1
        out[(fn, ln)] = seen[(feed, key)]
    return out


def test_mark_duplicates_matches_brute_force_on_odd_rows(spark, data_dir):
    root = data_dir.rstrip("/") + "/odd"
    pdf = pd.read_parquet(f"{root}/feed_lines.parquet")
    expected = _brute_feed_ranks(pdf)
    got = {(r.file_name, r.line_no): r.dup_rank for r in feeds.mark_duplicates(spark, root).collect()}
    assert got == expected


def test_per_file_laws(spark, data_dir):
    root = data_dir.rstrip("/") + "/sf0.001"
    marked = feeds.dedupe_delimited_feed(spark, root)
    short = feeds.quarantine_short_rows(spark, root)
    records = feeds.read_feed_records(spark, root)
    assert marked.count() + short.count() == records.count()
    surv = marked.filter("not is_duplicate")
    assert surv.count() == surv.select("file_name", "key").distinct().count()
    again = feeds.dedupe_delimited_feed(spark, root)
    assert marked.exceptAll(again).count() == 0


def test_unique_plus_duplicates_are_the_keyed_records(spark, data_dir):
    root = data_dir.rstrip("/") + "/odd"
    uniq = feeds.unique_records(spark, root)
    dups = feeds.duplicate_records(spark, root)
    keyed = feeds.key_by_positions(spark, root)
    assert uniq.count() + dups.count() == keyed.count()
    assert uniq.count() == uniq.select("feed", "key").distinct().count()


def test_top_keys_ranked(spark, data_dir):
    top = feeds.top_duplicated_keys(spark, data_dir.rstrip("/") + "/sf0.001").collect()
    for feed in {r.feed for r in top}:
        ranks = sorted((r.rank, r.n_records) for r in top if r.feed == feed)
        assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1))
        assert [n for _, n in ranks] == sorted((n for _, n in ranks), reverse=True)


def test_sort_unique_positions_have_no_gaps(spark, data_dir):
    out = feeds.sort_unique_by_key(spark, data_dir.rstrip("/") + "/sf0.001").toPandas()
    for _, g in out.groupby("file_name"):
        assert sorted(g.position) == list(range(1, len(g) + 1))


def test_hot_key_ranks_in_small_blocks(spark):
    import random

    from intakeflow.operators.dedupe import file_order_block, rank_within_key

    rnd = random.Random(11)
    rows = []
    for f in range(6):
        for ln in range(1, 60):
            key = "000000000" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}"  # a placeholder shared by many records
            rows.append((f"file{f}", ln, key, f % 3))
    df = spark.createDataFrame(rows, "file_name string, line_no long, k string, t int")
    ranked = rank_within_key(df, ["k"], ["t", "file_name", "line_no"], file_order_block(["t", "file_name"], block_size=4))
    got = {(r.file_name, r.line_no): r.dup_rank for r in ranked.collect()}
    seen = collections.Counter()
    want = {}
    for fn, ln, key, t in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        seen[key] += 1
        want[(fn, ln)] = seen[key]
    assert got == want


def test_gate_counts_add_up(spark, data_dir):
    root = data_dir.rstrip("/") + "/sf0.001"
    gate = feeds.duplicate_gate(spark, root)
    totals = gate.agg(F.sum("n_records"), F.sum("n_duplicates"), F.sum("n_quarantined")).collect()[0]
    keyed = feeds.key_by_positions(spark, root).count() + feeds.key_by_tags(spark, root).count()
    dups = feeds.dedupe_delimited_feed(spark, root).filter("is_duplicate").count() + feeds.dedupe_xml_feed(
        spark, root
    ).filter("is_duplicate").count()
    quarantined = feeds.quarantine_short_rows(spark, root).count() + feeds.quarantine_malformed_xml(spark, root).count()
    assert tuple(totals) == (keyed, dups, quarantined)
    assert gate.filter("(n_duplicates > 0) != (status = 201)").count() == 0


def test_approx_distinct_keys_exact_when_small(spark, data_dir):
    root = data_dir.rstrip("/") + "/sf0.01"
    approx = {r.feed: r.approx_keys for r in feeds.approx_distinct_keys_per_feed(spark, root).collect()}
    exact = {}
    for r in feeds.key_by_positions(spark, root).select(F.regexp_extract("file_name", "/landing/([^/]+)", 1).alias("feed"), "key").distinct().groupBy("feed").count().collect():
        exact[r.feed] = r["count"]
    for r in feeds.key_by_tags(spark, root).select(F.regexp_extract("file_name", "/landing/([^/]+)", 1).alias("feed"), "key").distinct().groupBy("feed").count().collect():
        exact[r.feed] = r["count"]
    assert set(approx) == set(exact)
    for feed, n in exact.items():
        if n < 1000:
            assert approx[feed] == n
        else:
            assert abs(approx[feed] - n) <= 0.05 * n
