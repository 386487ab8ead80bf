import random

from pyspark.sql import functions as F

from revlake.llm import repeated_lines as rl


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute_force(rows, edits):
    seen, out = [], {}
    for doc_id, text in sorted(r for r in rows if r[0] is not None and r[1]):
        for n, line in enumerate(text.split("\n")):
            long = len(line) >= rl.SHORTEST
            if line in seen or long and any(len(s) >= rl.SHORTEST and distance(line, s) <= edits for s in seen):
                out.setdefault(doc_id, []).append(n)
            if line.strip():
                seen.append(line)
    return out


def edited(line, times, rng):
    for _ in range(times):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "x", "é", line[at] + "q"]) + line[at + 1 :]
    return line


def corpus(seed=4):
    rng = random.Random(seed)
    base = ["".join(rng.choice("ab cdé") for _ in range(rng.choice([20, 21, 40]))) for _ in range(25)]
    line = lambda: edited(rng.choice(base), rng.randint(0, 4), rng) if rng.random() < 0.8 else rng.choice(["", " ", "short", f"short {rng.randint(0, 9)}"])
    return [(i, "\n".join(line() for _ in range(rng.randint(0, 6)))) for i in range(60)]


def test_removed_lines_equal_brute_force(spark):
    rows = corpus()
    documents = spark.createDataFrame(rows, "doc_id int, text string")
    for edits in (1, 2, 3):
        got = {r.doc_id: r.removed for r in rl.repeated_lines(documents, edits).collect()}
        assert got == brute_force(rows, edits) and got


def test_longer_lines_may_differ_in_more(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("ab cdé") for _ in range(n)) for n in (20, 38, 40, 42, 79, 80, 82, 100, 159, 161, 330) for _ in range(2)]
    lines = base + [edited(line, rng.randint(1, 7), rng) for line in base for _ in range(6)]
    lines = [line for line in lines if len(line) >= rl.SHORTEST]
    rng.shuffle(lines)
    expected = {}
    for n, line in enumerate(lines):
        if any(distance(line, s) <= (min(len(line), len(s)) // 20).bit_length() for s in lines[:n]):
            expected[n] = [0]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.removed for r in rl.repeated_lines(documents).collect()}
    assert got == expected and 20 < len(got) < len(lines) - 22


def test_many_lines_that_are_alike(spark):
    rng = random.Random(9)
    base = "the same notice stands below every page, with another number: "
    lines = [f"{base}{rng.randrange(10**4):04}" for _ in range(150)] + [f"{base[:40]}{rng.randrange(10**12):012} {n}" for n in range(60)]
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for edits in (2, 3):
        assert {r.doc_id: r.removed for r in rl.repeated_lines(documents, edits).collect()} == brute_force(rows, edits)


def test_odd_rows(spark):
    line = "a line that is long enough to count"
    rows = [(None, line, 1), (5, None, 2), (7, f"{line}\n\n{line}!", 3), (7, f"{line}\n\n{line}!", 3), (-2, f"{line}?\nend", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, line int")
    removed = {r.doc_id: r.removed for r in rl.repeated_lines(documents).collect()}
    assert removed == {7: [0, 2]}
    text = documents.select(rl.without_lines(F.col("text"), F.array(F.lit(0), F.lit(2))).alias("t")).collect()
    assert [r.t for r in text] == ["", None, "", "", "end"]
    assert rl.repeated_lines(documents.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = rl.repeated_lines(spark.createDataFrame([(1, "x")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
