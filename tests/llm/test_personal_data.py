import random
import re

from callqa.llm.personal_data import certain_spans, find_personal_data, fit_field, passes_luhn

#: The patterns in their plain form.
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _plain(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True,
                kind == 1 and all(int(part) <= 255 for part in m[0].split(".")),
                12 <= len(digits) <= 19 and passes_luhn(digits),
                9 <= len(digits) <= 15,
            )[kind]
            if good:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_equal_their_plain_form():
    draw = random.Random(5)
    for signs in ("ab@@..-+ 0123459()é%", "4 -1230+"):
        for _ in range(8000):
            text = "".join(draw.choice(signs) for _ in range(draw.randint(0, 45)))
            assert certain_spans(text) == _plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a.b" * 100_000 + "@", "+1" + "(" * 300_000, "1.2." * 100_000):
        certain_spans(text)


def test_later_mentions_follow_the_first(documents):
    """Numbers and addresses here are made up."""
    text = "Call +1 (212) 555-0143 today. Again: 555-0143. Build 77 of v2.0, mail a.b@mail.example.com now."
    plain = [(i, f"Ring +1 (646) 555-01{i:02d} or write to x{i}@mail.example.com about item {i} of 7.") for i in range(60)]
    table = documents([(100, text), (101, None), (102, ""), (102, ""), (103, "no digits"), *plain])
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(table, fit_field(table)).collect()}
    marked = {(s["kind"], text[s["start"] : s["end"]], s["certain"]) for s in found[100]}
    assert marked == {("phone", "+1 (212) 555-0143", True), ("phone", "555-0143", False), ("email", "a.b@mail.example.com", True)}
    assert found[101] == found[102] == found[103] == []
    assert all([s["certain"] for s in found[i]] == [True, True] for i in range(60))


def test_all_later_mentions_follow_the_first(documents):
    """Numbers here are made up; most of that shape are order numbers."""
    text = "Call +1 (212) 555-0143 today." + " Again: 555-0143." * 40
    orders = [(i, f"Order {100 + i % 900}-{1000 + i % 9000} came in {1990 + i % 40}.") for i in range(30_000)]
    phones = [(40_000 + i, f"Ring +1 (646) 555-01{i:02d} about item {i} of 7. Part 44{i:02d}-{i + 300} fits, see 44{i:02d}-{i + 300}.") for i in range(60)]
    field = fit_field(documents([*orders, *phones]))
    found = find_personal_data(documents([(1, text), orders[0]]), field).orderBy("doc_id", "spans").collect()
    assert sorted(len(r["spans"]) for r in found) == [0, 41]


def test_empty_table(documents):
    assert find_personal_data(documents([]), fit_field(documents([]))).count() == 0
