"""Staging and formulas when files repeat, clash or a job stops half-way. All records are made up for the tests."""

import contextlib
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from etlcraft.plans import reviews
from etlcraft.sinks import staged_files
from etlcraft.streaming.reviews import handle_notifications, staged_reviews


def put(root, name, *authors):
    path = f"{root}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"placeId": "p", "reviews": [{"name": a, "stars": 3} for a in authors]}], f)


def notify(spark, root, *names):
    handle_notifications(spark, root, spark.createDataFrame([(n,) for n in names], "name string"))


def staged(spark, root):
    return sorted((r.source_file, r.author_name) for r in staged_reviews(spark, root).collect())


def test_equal_base_names_keep_their_own_reviews(spark, workdir):
    put(workdir, "raw/d1/x.json", "a")
    put(workdir, "raw/d2/x.json", "b")
    rows = reviews.drain_raw(spark, workdir, "r1").collect()
    assert sorted((r.source_file, r.author_name) for r in rows) == [("raw/d1/x.json", "a"), ("raw/d2/x.json", "b")]


def test_a_retry_takes_the_newer_upload(spark, workdir):
    put(workdir, "raw/x.json", "old")
    reviews.drain_raw(spark, workdir, "r1")
    put(workdir, "raw/x.json", "new")
    assert [r.author_name for r in reviews.drain_raw(spark, workdir, "r1").collect()] == ["new"]


def test_names_that_start_alike_are_separate_files(spark, workdir):
    put(workdir, "raw/p_backup.json", "b")
    notify(spark, workdir, "raw/p_backup.json")
    put(workdir, "raw/p.json", "a")
    notify(spark, workdir, "raw/p.json")
    assert staged(spark, workdir) == [("raw/p.json", "a"), ("raw/p_backup.json", "b")]


def test_a_reupload_without_reviews_removes_the_earlier_ones(spark, workdir):
    put(workdir, "raw/x.json", "a")
    put(workdir, "raw/y.json", "b")
    notify(spark, workdir, "raw/x.json", "raw/y.json")
    put(workdir, "raw/x.json")
    notify(spark, workdir, "raw/x.json")
    assert staged(spark, workdir) == [("raw/y.json", "b")]


def test_files_of_a_stopped_write_never_appear(spark, workdir):
    put(workdir, "raw/x.json", "a")
    os.makedirs(f"{workdir}/staging/_tasks/stopped")
    with open(f"{workdir}/staging/_tasks/stopped/1.csv", "w", encoding="utf-8") as f:
        f.write("author_name,rating\nlost,1\n")
    notify(spark, workdir, "raw/x.json")
    assert staged(spark, workdir) == [("raw/x.json", "a")]


def test_a_failed_write_leaves_no_files(spark, workdir):
    put(workdir, "raw/x.json", "a")
    put(workdir, "raw/y.json", "b")
    rows = reviews.read_raw_place_files(spark, workdir).selectExpr("source_file", "file_size", "file_modified", "true has_row", "'n' author_name",
                                                                    "if(source_file = 'raw/y.json', raise_error('stop'), 1L) rating")
    with pytest.raises(Exception, match="stop"):
        reviews.stage_reviews(rows, workdir, "r1")
    assert os.path.exists(f"{workdir}/raw/x.json") and not glob.glob(f"{workdir}/staging/*.csv") and not glob.glob(f"{workdir}/staging/_log/*/*")
    assert len(reviews.drain_raw(spark, workdir, "r1").collect()) == 2


@pytest.mark.parametrize("stopped_after", range(6))
def test_a_retry_finishes_the_moves_and_returns_every_file(spark, workdir, monkeypatch, stopped_after):
    """The run stops after any number of its moves: two outputs, then two sources."""
    for name in ("x", "y", "z"):
        put(workdir, f"raw/{name}.json", name)
    monkeypatch.setattr(reviews, "finish_moves", lambda *_: None)
    reviews.drain_raw(spark, workdir, "r1")
    monkeypatch.undo()
    store, root = staged_files.open_store(workdir)
    moves = []

    class Stopping:
        def __getattr__(self, name):
            return getattr(store, name)

        def move(self, source, target):
            if len(moves) == stopped_after:
                raise KeyboardInterrupt
            moves.append(source)
            store.move(source, target)

    folders = [n for n in os.listdir(f"{workdir}/staging/_tasks")]
    with contextlib.suppress(KeyboardInterrupt):
        for folder in folders:
            for entry in staged_files._entries(store, root, folder):
                staged_files.put_in_place(Stopping(), root, folder, entry)
    put(workdir, "raw/late.json", "late")
    rows = reviews.drain_raw(spark, workdir, "r1").collect()
    assert sorted((r.source_file, r.author_name) for r in rows) == [("raw/late.json", "late"), ("raw/x.json", "x"), ("raw/y.json", "y"), ("raw/z.json", "z")]
    assert sorted(os.listdir(f"{workdir}/processed")) == ["late.json", "x.json", "y.json", "z.json"] and not os.listdir(f"{workdir}/raw")


def test_a_file_uploaded_while_its_older_self_is_staged_is_kept(spark, workdir, monkeypatch):
    put(workdir, "raw/x.json", "old")
    monkeypatch.setattr(reviews, "finish_moves", lambda *_: None)
    reviews.drain_raw(spark, workdir, "r1")
    monkeypatch.undo()
    put(workdir, "raw/x.json", "newer")
    staged_files.finish_moves(spark, workdir, "r1")
    assert os.path.exists(f"{workdir}/raw/x.json")
    assert [r.author_name for r in reviews.drain_raw(spark, workdir, "r1").collect()] == ["newer"]


def test_names_of_digits_stay_text(spark, workdir):
    put(workdir, "raw/x.json", "007", "12")
    reviews.drain_raw(spark, workdir, "r1")
    loaded = reviews.load_staged_reviews(spark, f"{workdir}/staging/transformed_*.csv", f"{workdir}/table", "digit_names")
    assert sorted(r.author_name for r in loaded.collect()) == ["007", "12"]
