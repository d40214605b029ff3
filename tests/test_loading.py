"""Tests for loading a folder into the fact table. The malformed files are synthetic."""

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from panelspark.jobs.loading import load_folder
from panelspark.operators import inspection
from panelspark.operators.digest import digest
from panelspark.operators.extracts import (
    split_large_files,
    filter_measure_files,
    build_staged_rows,
)
from panelspark.operators.loading import STRICT_RULES, VERBATIM_RULES, fact_rows
from panelspark.plans import inputs
from panelspark.sources.folder import read_folder, write_files
from tests.compare import assert_rows, collect_rows
from tests.worked_example import write_extract

FEBRUARY_FILENAME = "amb_qtd_aprovada_022024.csv"
CORRECTED_CSV = '"Município";"0101 Alpha"\n"100002 Rio Azul";7\n"100001 Vila Norte";1,5'


def test_chunked_reads_match_whole_file_reads(spark, odd_dir, tmp_path, configure):
    folder = tmp_path / "a+b %41"
    write_files(inputs.current_files(spark, odd_dir), folder)
    write_extract(folder, "qtd_aprovada", "02/2024", "Município;A\n" + "X;1\n" * 9_000)
    (folder / "amb_qtd_aprovada_032024.csv").write_text(
        "\n" * 5_000 + "Município;A\n" * 2
    )
    (folder / "amb_qtd_aprovada_042024.csv").write_text("Município;A" + "\n" * 9_000)

    def build_outputs(files):
        measure_files = filter_measure_files(files)
        shape = digest(build_staged_rows(measure_files, every_line=True)).shape()
        return [
            fact_rows(files, STRICT_RULES),
            inspection.profile_columns(measure_files),
            shape,
        ]

    whole_files = read_folder(spark, folder)
    expected = [collect_rows(output) for output in build_outputs(whole_files)]
    variants = [split_large_files(whole_files, whole_bytes=0, piece_lines=2)]
    for max_partition_bytes in ("700", "128m"):
        configure("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        variants.append(read_folder(spark, folder, whole_bytes=0).checkpoint())
    for chunks in variants:
        assert chunks.count() > whole_files.count()
        for output, expected_rows in zip(build_outputs(chunks), expected):
            assert_rows(output, expected_rows)


def test_does_not_hold_all_cells_of_a_file_in_memory(spark):
    # Under 1 MB of text expands to 10 GB once each cell is paired with its long header.
    text = ";".join(["x" * 10_000] * 50) + "\n1" * 20_000
    files = spark.createDataFrame(
        [(FEBRUARY_FILENAME, text)], "file_name string, csv_text string"
    )
    metrics = Observation()
    facts = fact_rows(files, VERBATIM_RULES).observe(
        metrics, count("category").alias("cells")
    )
    facts.write.format("noop").mode("append").save()
    assert metrics.get == {"cells": 1_000_000}
