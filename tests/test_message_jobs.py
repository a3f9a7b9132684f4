"""Jobs over whole messages and records, against plain computations over the same tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from quill.functions.json_values import values_of
from quill.operators.records import keep_person_records, person_versions
from quill.plans import catalog as C
from quill.plans import messages as M
from quill.plans import streams as P
from quill.plans import text_lines as L
from tests.oracle import assert_same, duck

FIRST = "SELECT message_id, d.topic AS topic, d.publish_time AS publish_time, d.data AS data FROM (SELECT message_id, min({{'received_at': received_at, 'data': data, 'publish_time': publish_time, 'topic': topic}}) AS d FROM {} GROUP BY message_id)"


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _first(folder, table="text_messages"):
    return duck(folder, FIRST.format(table))[1]


def _decoded(folder):
    for message, topic, published, data in _first(folder):
        try:
            yield message, topic, published, bytes(data).decode()
        except UnicodeDecodeError:
            pass


def _words(text):
    return re.findall(r"(?:[^\W]|')+", text)


def test_trending_words(spark, sf001):
    assert assert_same(P.trending_words(spark, sf001), sf001, P.TRENDING_WORDS_SQL) > 0


def test_word_collocations(spark, folder):
    assert assert_same(L.word_collocations(spark, folder), folder, L.WORD_COLLOCATIONS_SQL) > 0


def test_export_batches(spark, folder):
    topics = defaultdict(list)
    for message, topic, published, data in _first(folder):
        topics[topic].append((published, message.encode(), message, bytes(data)))
    want = set()
    for topic, rows in topics.items():
        batch, ids, size = 1, [], 0
        for _, _, message, data in sorted(rows):
            if ids and (len(ids) == 100 or size + len(data) > 2000):
                want.add((topic, batch, tuple(ids), size))
                batch, ids, size = batch + 1, [], 0
            ids.append(message)
            size += len(data)
        want.add((topic, batch, tuple(ids), size))
    rows = M.batch_messages_for_export(spark, folder, 100, 2000).collect()
    assert {(r.topic, r.batch, tuple(r.message_ids), r.bytes) for r in rows} == want and len(rows) == len(want)
    assert all(sum(map(len, r.data)) == r.bytes for r in rows)


def test_json_values(spark, folder, tmp_path):
    found = defaultdict(dict)
    for r in M.json_payload_values(spark, folder, str(tmp_path)).collect():
        found[r.message_id][tuple(r.path)] = (r.kind, r.text, r.number, r.integer, r.flag)
    accepted = 0
    for message, _, _, data in _first(folder, "json_messages"):
        reason, values = values_of(bytes(data))
        accepted += reason is None
        want = {tuple(v["path"]): repr(tuple(v.get(k) for k in ("kind", "text", "number", "integer", "flag"))) for v in values or []}
        assert {path: repr(value) for path, value in found[message].items()} == want
    assert accepted > 0
    assert spark.read.parquet(str(tmp_path)).where("status != 'accepted'").count() == len(_first(folder, "json_messages")) - accepted


@pytest.mark.parametrize(
    ("text", "want"),
    [
        (b' {"a": [1, {"b": null}], "a": [true, 2.5, "x\\u00e9"]} ', {("a", "0"): True, ("a", "1"): 2.5, ("a", "2"): "xé"}),
        (b"-7", {(): -7}),
        (b"1e400", {(): float("inf")}),
        (b"9223372036854775808", {(): 2.0**63}),
        (b"[[], {}]", {}),
        (b'{"": "", "A": 1, "a": 2}', {("",): "", ("A",): 1, ("a",): 2}),
        (b"{'a': 1}", None),
        (b"1 2", None),
        (b"", None),
        (b"\xff", None),
        (b'"\\ud800"', None),
        (b"[" * 1_000_000, None),
        (None, None),
    ],
)
def test_values_of_one_payload(text, want):
    reason, values = values_of(text)
    if want is None:
        assert reason and values is None
        return
    kinds = {"number": lambda v: v["number"] if v.get("integer") is None else v["integer"], "string": lambda v: v["text"]}
    kinds |= {"boolean": lambda v: v["flag"], "null": lambda v: None}
    assert reason is None and {tuple(v["path"]): kinds[v["kind"]](v) for v in values} == want


def test_default_function_over_messages(spark, folder, tmp_path):
    want = Counter()
    for message, topic, _, text in _decoded(folder):
        values = [("characters", None, len(text))]
        for word in _words(text):
            number = re.fullmatch("[0-9]{1,18}", word)
            values.append(("numbers", None, int(word)) if number else ("words", word, None))
        want.update((message, topic, output, n, text, whole) for n, (output, text, whole) in enumerate(values, 1))
    rows = M.run_custom_function(spark, folder, output=str(tmp_path))
    assert Counter(map(tuple, rows.collect())) == want
    assert dict(spark.read.parquet(str(tmp_path / "numbers")).dtypes)["value"] == "bigint"
    assert dict(spark.read.parquet(str(tmp_path / "words")).dtypes)["value"] == "string"


def test_own_function_with_settings(spark, sf001, tmp_path):
    def long_words(text, least):
        for word in text.split():
            if len(word) >= least:
                yield "long", word

    rows = M.run_custom_function(spark, sf001, long_words, {"least": 9}, {"long": "string"}, str(tmp_path))
    want = Counter(w for _, _, _, text in _decoded(sf001) for w in text.split() if len(w) >= 9)
    assert Counter(r.text for r in rows.collect()) == want and want


def test_action_funnel(spark, folder):
    events = defaultdict(list)
    for r in M.parse_json_payloads(spark, folder).collect():
        if r.user_id is not None:
            events[r.user_id].append((r.publish_time, r.action))
    steps = ["open", "view", "view", "click"]
    want = [0] * len(steps)
    for own in events.values():
        last, step = None, 0
        for time, action in sorted(own, key=lambda e: e[0]):
            if step < len(steps) and action == steps[step] and (last is None or time > last):
                want[step] += 1
                last, step = time, step + 1
    rows = sorted(M.user_action_funnel(spark, folder, steps).collect())
    assert [(r.step, r.action, r.users) for r in rows] == [(n, a, u) for n, (a, u) in enumerate(zip(steps, want), 1)]
    assert [r.share for r in rows] == [u / want[0] for u in want] and want[0]
    assert [(r.users, r.share) for r in M.user_action_funnel(spark, folder, ["no such"]).collect()] == [(0, None)]


def test_word_length_quantiles(spark, folder):
    lengths = defaultdict(list)
    for _, _, published, text in _decoded(folder):
        lengths[published.astimezone(dt.timezone.utc).replace(tzinfo=None).date()] += map(len, _words(text))
    lengths = {day: sorted(own) for day, own in lengths.items() if own}
    days = {(day, day + dt.timedelta(days=1)): own for day, own in lengths.items()}
    days[min(lengths), max(lengths) + dt.timedelta(days=1)] = sorted(n for own in lengths.values() for n in own)
    rows = P.word_length_quantiles_by_range(spark, folder).collect()
    assert len(rows) == 3 * len(days)
    for r in rows:
        own = days[r.range_start.date(), r.range_end.date()]
        assert r.words == len(own)
        assert sum(n < r.length for n in own) <= (r.q + 0.01) * len(own)
        assert sum(n <= r.length for n in own) >= (r.q - 0.01) * len(own)


def _history(records):
    """Versions per person from (id, time, values), the greatest of equal times."""
    people = defaultdict(dict)
    for person, time, values in records:
        people[person][time] = max(people[person].get(time, values), values)
    out = []
    for person, own in people.items():
        versions = []
        for time in sorted(own):
            if not versions or versions[-1][1] != own[time]:
                versions.append((time, own[time]))
        ends = [t for t, _ in versions[1:]] + [None]
        out += [(person, n, values, time, end) for n, ((time, values), end) in enumerate(zip(versions, ends), 1)]
    return Counter(out)


def test_history_in_any_number_of_loads(spark, tmp_path):
    schema = (
        "record_id string, kind string, fullName string, age bigint, gender string, "
        "phoneNumber struct<areaCode:bigint,number:bigint>, children array<string>, loaded_at timestamp"
    )
    start = dt.datetime(2026, 3, 1)
    # People made up for this test.
    people = [(str(n % 5), "k", "AB"[n * n % 3 % 2], None, None, None, [], start + dt.timedelta(hours=n * 7 % 23)) for n in range(60)]
    want = _history([(p[0], p[7], p[2]) for p in people])
    bad = ("1", "k", None, 1, None, None, None, start)
    for name, loads in (("one", [people]), ("many", [people[40:], [bad], people[:20], people[10:45], people])):
        for load in loads:
            rejected = keep_person_records(spark.createDataFrame(load, schema), str(tmp_path / name))
            assert rejected.count() == load.count(bad)
        records = C.read_merged(spark, str(tmp_path / name), C.R.PERSON_RECORD_SCHEMA)
        got = person_versions(records).collect()
        assert Counter((r.record_id, r.version, r.fullName, r.valid_from, r.valid_to) for r in got) == want


def test_latest_versions_are_the_merged_people(spark, folder, tmp_path):
    columns = ["record_id", "kind", "fullName", "age", "gender", "phoneNumber", "children"]
    for _ in range(2):  # loading the same records again changes nothing
        history = C.person_record_history(spark, folder, str(tmp_path))
        latest = Counter(map(repr, history.where("valid_to IS NULL").select(*columns).collect()))
        assert latest == Counter(map(repr, C.merge_person_table(spark, folder).select(*columns).collect()))
