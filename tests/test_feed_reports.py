"""Corrections, histories, totals and policy tables against plain Python.

The feed is changed for the tests: one file lands three times, with changed,
lost and returning records, and some of its transactions are sent again.
"""

from __future__ import annotations

import glob
import os
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedflat import jobs
from feedflat.plans.extract import EXTRACT_COLUMNS
from feedflat.plans.published import AMOUNT_COLUMNS, DATE_COLUMNS, TEXT_COLUMNS
from tests import brute as B
from tests import test_jobs_match_brute_force as E
from tests.conftest import data_root, load_rows

BATCH = re.compile("[a-zA-Z]*_([0-9]{8})")


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    source, target = os.path.join(data_root(), "sf0.001"), str(tmp_path_factory.mktemp("relanded"))
    for name in ("fin_trans_val", "trx_overrides"):
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{target}/{name}.parquet")
    events, files = (pq.read_table(f"{source}/{n}.parquet") for n in ("commission_events", "feed_files"))
    landed = [r for r in files.to_pylist() if r["src_sys"] and BATCH.match(r["file_name"])]
    name = max({r["file_name"] for r in landed}, key=lambda f: sum(x == f for x in events["file_name"].to_pylist()))
    rows = events.to_pylist()
    first = [r for r in rows if r["file_name"] == name]
    later = [timedelta(days=n) for n in (1, 2)]
    amount = re.compile("<(AmtProcessed|Amount)>[^<]*<")
    for n, r in enumerate(first):
        # The second landing changes some records and lacks others; the third brings most of them back.
        changed = amount.sub(rf"<\1>{n}.25<", r["payload"]) if n % 5 == 0 else r["payload"]
        if n % 7:
            rows.append(r | {"landed_at": r["landed_at"] + later[0], "payload": changed})
        rows.append(r | {"landed_at": r["landed_at"] + later[1], "payload": changed if n % 10 == 0 else r["payload"]})
        # Another file sends some transactions again: as they are, changed, and as before.
        for copy in range(n % 4):
            rows.append(r | {"file_name": f"Again_2023121{copy}0.txt", "payload": changed if copy == 1 else r["payload"]})
    landings = files.to_pylist() + [r | {"landed_at": r["landed_at"] + t} for r in landed if r["file_name"] == name for t in later]
    system = next(r["src_sys"] for r in landed if r["file_name"] == name)
    landings += [{"file_name": f"Again_2023121{n}0.txt", "landed_at": first[0]["landed_at"], "src_sys": system} for n in range(3)]
    pq.write_table(pa.Table.from_pylist(rows, events.schema), f"{target}/commission_events.parquet")
    pq.write_table(pa.Table.from_pylist(landings, files.schema), f"{target}/feed_files.parquet")
    return target


@pytest.fixture(scope="module")
def feed(tables):
    return E.read_feed(tables)


@pytest.fixture(scope="module")
def extract(feed):
    return E.expected_extract(feed)


def batches(feed):
    """file_name -> (batch_date, src_sys) of the files that a batch publishes."""
    return {f: (m[1], s) for f, (_, s, _) in B.latest_files(feed["files"]).items() if s is not None and (m := BATCH.match(f))}


def test_corrections_turn_each_landing_into_the_next(spark, tables, feed, tmp_path):
    published, landings = batches(feed), defaultdict(set)
    for f, _, at, _ in feed["events"]:
        landings[f].add(at)
    expected, changes = {}, {}
    for f in [f for f in published if len(landings[f]) > 1]:
        before = None
        for at in sorted(landings[f]):
            now = [r for r in feed["events"] if r[0] == f and r[2] == at]
            rows = E.expected_extract(feed | {"classified": B.classify(now, feed["files"], feed["codes"])})
            rows = Counter(tuple(r[c] for c in EXTRACT_COLUMNS) for r in rows.values())
            if before is not None:
                day, system = published[f]
                changes[f, at] = before - rows, rows - before
                for side, rest in enumerate(changes[f, at]):
                    for row, n in rest.items():
                        key = f, at, row[1], f"{system}MD_{day}.txt"
                        expected.setdefault(key, [0, 0])[side] += n
            before = rows
    out = str(tmp_path / "corrections")
    found = {tuple(r)[:4]: list(r)[4:] for r in jobs.landing_correction_feed(spark, tables, out).collect()}
    assert found == expected and len(changes) == 2 and all(all(c) for c in changes.values())
    written = defaultdict(Counter)
    for r in spark.read.parquet(out).collect():
        written[r.file_name, r.landed_at, r.change][tuple(r[c] for c in EXTRACT_COLUMNS)] += r.copies
    for (f, at), (back, added) in changes.items():
        assert (written[f, at, "take_back"], written[f, at, "add"]) == (back, added)


def test_versions_of_each_transaction(spark, tables, feed):
    landed = {(f, r): at for f, r, at, _ in B.current(feed["events"])}
    sendings = defaultdict(list)
    for f, r, root in E.emitted(feed):
        content = E._identity(root) | E._dates(root) | E._codes(root) | E._amounts(root)
        if content["TRANS_SEQ_NUM"]:
            content["FUND_LINES"] = [line for _, line in E.fund_lines(root)]
            sendings[content["TRANS_SEQ_NUM"]].append((landed[f, r], f, r, content))
    expected = {}
    for number, sent in sendings.items():
        versions = []
        for at, f, r, content in sorted(sent, key=lambda s: s[:3]):
            before = versions[-1]["content"] if versions else None
            if content == before:
                versions[-1]["sendings"] += 1
            else:
                changed = sorted(c for c in content if before and content[c] != before[c])
                versions.append({"row": (f, r, at), "content": content, "sendings": 1, "changed": changed})
        for n, v in enumerate(versions, 1):
            following = versions[n]["row"][2] if n < len(versions) else None
            expected[number, n] = (*v["row"], following, n == len(versions), v["sendings"], v["changed"])
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.transaction_history(spark, tables).collect()}
    assert found == expected
    assert max(n for _, n in found) == 3 and any(r[5] > 1 for r in found.values())


def amount(text):
    bare = text.strip(" \t\r\n")
    return Decimal(bare) if re.fullmatch(r"[+-]?[0-9]{1,18}(\.[0-9]{1,6})?", bare) else None


def test_control_totals(spark, tables, feed, extract):
    columns = ("GROS_AMT", "NET_AMT", "TOTAL_FED_WITHHOLDING", "TOTAL_STATE_WITHHOLDING", "DPST_RETAIN_AGENT_1_AMT")
    published, expected = batches(feed), defaultdict(lambda: [0] * 9)
    for (f, _, pos), row in extract.items():
        if f not in published:
            continue
        sums = expected[(*published[f], row["TRANS_CD"], row["REVERSAL_INDICATOR"])]
        texts = [(7, row["FUND_ALLOC_AMT"])] + ([(n, row[c]) for n, c in enumerate(columns, 2)] if pos == 1 else [])
        sums[0] += pos == 1
        sums[1] += 1
        for n, text in texts:
            sums[n] += amount(text) or 0
            sums[8] += amount(text) is None and text.strip(" \t\r\n") != ""
    found = {tuple(r)[:4]: list(r)[4:] for r in jobs.batch_control_totals(spark, tables).collect()}
    assert found == expected


def test_latest_state_of_each_policy(spark, tables, feed, extract):
    landed = {(f, r): at for f, r, at, _ in B.current(feed["events"])}
    latest, numbers = {}, defaultdict(set)
    for (f, r, _), row in extract.items():
        policy, order = row["POLICY_NUMBER"], (row["TRANS_PROCESSED_DATE"], landed[f, r], f, r)
        numbers[policy].add(row["TRANS_SEQ_NUM"])
        if policy and (policy not in latest or order > latest[policy][0]):
            latest[policy] = order, row
    found = jobs.policy_master(spark, tables).collect()
    assert len(found) == len(latest)
    for r in found:
        row = latest[r.POLICY_NUMBER][1] | {"transactions": len(numbers[r.POLICY_NUMBER])}
        assert r.asDict() == {c: row[c] for c in r.asDict()}


def last_transactions(feed, extract):
    """Extract rows of each transaction's last sending, with the place of its event."""
    landed = {(f, r): at for f, r, at, _ in B.current(feed["events"])}
    sent = defaultdict(lambda: defaultdict(list))
    for (f, r, pos), row in sorted(extract.items()):
        sent[row["TRANS_SEQ_NUM"] or (f, r)][landed[f, r], f, r].append(row)
    return [(max(sendings), sendings[max(sendings)]) for sendings in sent.values()]


def test_statement_of_each_policy(spark, tables, feed, extract):
    withheld = ("TOTAL_FED_WITHHOLDING", "TOTAL_STATE_WITHHOLDING", "DPST_RETAIN_AGENT_1_AMT")
    lines, expected, sums = defaultdict(list), {}, defaultdict(int)
    for place, rows in last_transactions(feed, extract):
        lines[rows[0]["POLICY_NUMBER"]].append((rows[0]["TRANS_PROCESSED_DATE"], place, rows[0]))
    for policy, own in lines.items():
        for n, (day, (_, f, r), row) in enumerate(sorted(own, key=lambda x: x[:2]), 1):
            for c in withheld:
                sums[policy, day[:4], row["REVERSAL_INDICATOR"], c] += amount(row[c]) or 0
            expected[policy, n] = (
                f, r, row["TRANS_SEQ_NUM"], row["TRANS_CD"], row["REVERSAL_INDICATOR"], day, amount(row["GROS_AMT"]),
                *(amount(row[c]) for c in withheld), *(sums[policy, day[:4], row["REVERSAL_INDICATOR"], c] for c in withheld))
    found = jobs.policy_statement(spark, tables).collect()
    assert len(found) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def test_money_of_each_fund(spark, tables, feed, extract):
    expected, seen = defaultdict(lambda: [0] * 7), set()
    for place, rows in last_transactions(feed, extract):
        for row in rows:
            key = row["FUND_NUMBER"], row["TRANS_PROCESSED_DATE"][:6], row["TRANS_CD"], row["REVERSAL_INDICATOR"]
            for n, one in enumerate((place, row["POLICY_NUMBER"])):
                expected[key][n] += (key, one) not in seen
                seen.add((key, one))
            expected[key][2] += 1
            for n, c in enumerate(("FUND_ALLOC_AMT", "FUND_GAIN", "FUND_ADMIN_FEE"), 3):
                expected[key][n] += amount(row[c]) or 0
                expected[key][6] += amount(row[c]) is None and row[c].strip(" \t\r\n") != ""
    found = jobs.fund_money_by_month(spark, tables).collect()
    assert len(found) == len(expected) and {tuple(r)[:4]: list(r)[4:] for r in found} == expected


def test_policy_shares_and_ranks(spark, tables, feed, extract):
    events = Counter(B.text(root.find(B.POL + "PolicyNumber")) or "" for _, _, root, _ in E.readable(feed))
    rows = Counter(r["POLICY_NUMBER"] for r in extract.values())
    found = jobs.policy_skew_report(spark, tables).collect()
    assert {r.policy_number: (r.events, r.extract_rows) for r in found} == {p: (n, rows[p]) for p, n in events.items()}
    for r in found:
        assert r.events_rank == 1 + sum(n > r.events for n in events.values())
        assert r.rows_rank == 1 + sum(rows[p] > r.extract_rows for p in events)
        assert (r.event_share, r.row_share) == (r.events / sum(events.values()), r.extract_rows / sum(rows.values()))


def test_events_that_no_batch_publishes(spark, tables, feed, tmp_path):
    # Made up for the test: allowed codes in other spellings, and files that no landing knows.
    odd = str(tmp_path)
    pq.write_table(pq.read_table(f"{tables}/commission_events.parquet"), f"{odd}/commission_events.parquet")
    landings = pq.read_table(f"{tables}/feed_files.parquet")
    gone = landings["file_name"][0].as_py()
    pq.write_table(pa.Table.from_pylist([r for r in landings.to_pylist() if r["file_name"] != gone], landings.schema), f"{odd}/feed_files.parquet")
    codes = pq.read_table(f"{tables}/fin_trans_val.parquet")
    respelled = [r | {"fin_trans_cd": f" {r['fin_trans_cd'].lower()} "} if n % 2 else r for n, r in enumerate(codes.to_pylist())]
    pq.write_table(pa.Table.from_pylist(respelled, codes.schema), f"{odd}/fin_trans_val.parquet")
    pq.write_table(pq.read_table(f"{tables}/trx_overrides.parquet"), f"{odd}/trx_overrides.parquet")

    feed = E.read_feed(odd)
    files, published = B.latest_files(feed["files"]), batches(feed)
    allowed, expected = B.allowed_pairs(feed["codes"], feed["files"]), defaultdict(lambda: [0, set(), Decimal(0)])
    for (f, _), (status, reasons, root, _) in feed["classified"].items():
        system = files.get(f, (None, None))[1]
        code = None if root is None else B.code(root.find(B.TRX + "TrxTypeID"))
        causes = list(reasons) + ["unmatched_file"] * (f not in files or not BATCH.match(f)) + ["no_source_system"] * (system is None)
        if system is not None and code is not None and (system, code) not in allowed:
            causes.append(f"type_not_allowed:{code}")
        assert (not causes) == (status == "emitted" and f in published)
        for cause in causes:
            row = expected[system or "", cause]
            row[0] += 1
            row[1].add(f)
            row[2] += amount(B.text(root.find(B.RES + "AmtProcessed")) or "") or 0 if root is not None else 0
    found = {(r.src_sys, r.cause): r for r in jobs.held_back_events(spark, odd).collect()}
    assert {k: [r.events, r.files, r.gross_amount] for k, r in found.items()} == {k: [n, len(f), a] for k, (n, f, a) in expected.items()}
    for (system, cause), r in found.items():
        name, _, code = cause.partition(":")
        assert r.similar_codes == sorted(
            c for s, c in allowed if name == "type_not_allowed" and s == system and c.strip(" ").lower() == code.strip(" ").lower())
    assert any(r.similar_codes for r in found.values())


def test_published_rows_are_loaded_with_types(spark, tables, feed, extract, tmp_path):
    published, expected = batches(feed), Counter()
    for (f, _, _), row in extract.items():
        if f not in published:
            continue
        values, errors = {c: row[c] for c in TEXT_COLUMNS}, []
        for c in DATE_COLUMNS:
            try:
                values[c] = None if row[c] in ("", "00000000") else date.fromisoformat(row[c]) if len(row[c]) == 8 else int("x")
            except ValueError:
                values[c] = None
                errors.append(c)
        for c in AMOUNT_COLUMNS:
            values[c] = amount(row[c])
            errors += [c] if row[c] and values[c] is None else []
        day, system = published[f]
        expected[(f"{system}MD_{day}.txt", *values.values(), tuple(sorted(errors)))] += 1
    root = str(tmp_path / "published")
    found = jobs.published_extract_load(spark, tables, root).collect()
    assert Counter((*tuple(r)[:-1], tuple(r.errors)) for r in found) == expected
    (bad,) = glob.glob(f"{root}-loaded/*/readable=false")
    assert spark.read.parquet(bad).count() == sum(n for r, n in expected.items() if r[-1]) > 0
