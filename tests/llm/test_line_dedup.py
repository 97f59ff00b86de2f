from pyspark.sql import functions as F

from checkpost.llm import line_dedup


def test_cuts_lines_on_many_sites_only(spark):
    # Invented lines: "share me" is on 12 sites, "near" on exactly 10, "few" on 9, and one text is copied everywhere.
    rows = []
    for i in range(12):
        lines = [f"The own text of document {i} says something else than all the others do, at length."]
        lines += ["share me", ""] + ["near"] * (i < 10) + ["few"] * (i < 9)
        rows.append((i, "\n".join(lines), f"site{i}", "x"))
    rows += [(100 + i, "a copied text\nin two lines", f"site{i}", "x") for i in range(12)]
    rows += [(200, None, "site1", "x"), (201, "", None, "x"), (None, "share me\nand a longer line that stays here", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines_cut string")
    found = {r.doc_id: r for r in line_dedup.drop_widespread_lines(docs).collect()}
    assert len(found) == len(rows)
    for i in range(12):
        assert found[i].text.split("\n")[1:] == [""] + ["few"] * (i < 9)
        assert found[i].n_lines_cut == 1 + (i < 10)
        assert found[100 + i].text == "a copied text\nin two lines"
    assert (found[200].text, found[201].text, found[None].text) == (None, "", "and a longer line that stays here")
    assert line_dedup.drop_widespread_lines(docs.filter(F.lit(False))).count() == 0


def test_boilerplate_goes_however_much_of_a_document_it_is(spark):
    # Invented lines: the menu is nine tenths of each document that has a line of its own.
    menu = "Home | News | Contact | About this site | Terms of use | Privacy | Jobs | Help"
    rows = [(i, f"{menu}\n\nown {i}\n{menu}", f"site{i}") for i in range(12)] + [(50, f"{menu}\n \n{menu}", "site1")]
    found = {r.doc_id: (r.text, r.n_lines_cut) for r in line_dedup.drop_widespread_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: (f"\nown {i}", 2) for i in range(12)} | {50: (rows[-1][1], 0)}
