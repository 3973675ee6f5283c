"""Locations of the landed tables inside one table folder.

Every query takes a folder holding ``<table>.parquet`` datasets, so the same
code runs against any copy of the landed data.
"""

from __future__ import annotations

import os


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def doc_lines(base: str) -> str:
    return table_path(base, "doc_lines")


def text_lines(base: str) -> str:
    return table_path(base, "text_lines")


def tf_lines(base: str) -> str:
    return table_path(base, "tf_lines")


def idf_lines(base: str) -> str:
    return table_path(base, "idf_lines")


def set_members(base: str) -> str:
    return table_path(base, "set_members")


def char_matrix(base: str) -> str:
    return table_path(base, "char_matrix")


def hash_family(base: str) -> str:
    return table_path(base, "hash_family")


def lsh_configs(base: str) -> str:
    return table_path(base, "lsh_configs")
