"""Benchmark items in documents: verbatim, with new values, and texts that only look alike."""

from quarry.llm.decontamination import benchmark_leaks

# made up for the test
ITEM = "Every morning the farmer Tom feeds 12 hens with 3 kg of corn, and later Tom sells 12 eggs to his neighbour Ann for 2 dollars each."
SAME_FORM = "Every morning the farmer Tom feeds 12 hens with 3 kg of corn, and later Bob sells 70 eggs to his neighbour Ann for 2 dollars each."
DOCS = [
    (1, "Some words before it. " + ITEM + " And words after it."),
    (2, ITEM.replace("Tom", "Olaf").replace("12", "40").replace("3 kg", "9 lb").replace("Ann", "Eve")),
    (3, SAME_FORM.replace("Tom feeds 12", "Jim feeds 55")),
    (4, "The farmer feeds hens every morning and sells eggs to his neighbour later, for some dollars."),
    (5, None), (6, ""), (7, "the " * 30_000), (None, ITEM), (8, ITEM.upper()), (8, "x"), (9, ITEM), (9, ITEM),
    (10, ITEM[:50]), (11, ITEM + " " + ITEM.replace("12", "7")),
]


def test_finds_items_whose_values_fit(spark):
    docs = spark.createDataFrame([(*r, 1) for r in DOCS], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (4, "9 9 9 9 9 9 9 9 9 9 9"), (1, ITEM)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.found, 2), r.new_values) for r in benchmark_leaks(docs, items).collect()}
    assert found[1, 1] == found[9, 1] == found[11, 1] == found[8, 1] == (1.0, False)
    assert found[2, 1] == (1.0, True)
    assert {doc for doc, _ in found} == {1, 2, 8, 9, 11}
    assert benchmark_leaks(docs, items.limit(0)).count() == benchmark_leaks(docs.limit(0), items).count() == 0


def test_names_with_apostrophes_and_hyphens(spark):
    # made up for the test
    item = "On most days the baker and Tom's uncle Jean-Luc bring 12 loaves to Tom's shop and take 12 coins home."
    docs = spark.createDataFrame([(1, item), (2, "It was late and I'm sure that Jean-Luc's van had left. " + item),
                                  (3, item.replace("Jean-Luc", "Karl").replace("12", "30"))], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(map(tuple, benchmark_leaks(docs, items).collect())) == [(1, 1, 1.0, False), (2, 1, 1.0, False), (3, 1, 1.0, True)]


def test_short_items_and_sums_are_found_as_they_stand(spark):
    # made up for the test
    texts = ["What is the capital of France?", "12 + 7 - 3 =", "Anna 3 kg, Ben 4 kg, Carl 5 kg, Dora 6 kg, Emil 7 kg"]
    docs = spark.createDataFrame([*enumerate(f"Some say: {t} Others do not." for t in texts), (3, " ".join(reversed(texts[0].split()))),
                                  (4, "12 - 7 + 3"), (5, "12, 7, 3")], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert sorted(map(tuple, benchmark_leaks(docs, items).collect())) == [(i, i, 1.0, False) for i in range(3)]


def test_new_names_that_begin_sentences(spark):
    # made up for the test
    item = "Natalia made 48 clips. Natalia then sold half of them to friends. Tom bought the rest for 2 dollars. How much did they earn?"
    docs = spark.createDataFrame([(1, item.replace("Natalia", "Anna").replace("Tom", "Karl").replace("48", "60")), (2, item.lower())],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(map(tuple, benchmark_leaks(docs, items).collect())) == [(1, 1, 1.0, True), (2, 1, 1.0, False)]


def test_repeated_short_and_nameless_items(spark):
    # made up for the test
    other = "A ship with 30 sailors left the harbour at dawn and came back after nine days with 4 tons of salted fish."
    third = "When all lamps in the long corridor are lit the guard walks slowly from the gate to the tower and counts them."
    docs = spark.createDataFrame([(1, ITEM), (2, f"x {third} y"), (3, "The end is near. The dog ran."), (4, "So it was.\nThe\nNothing else"), (5, f"{other}")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (1, other), (1, third), (2, "The"), (None, third)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (5, 1), (2, None), (4, 2)}
