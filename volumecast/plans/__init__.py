"""Jobs: one function per job, each taking (spark, tables_dir[, settings]) and
returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
