"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and the names of its input columns. All follow these conventions:

- An output column overwrites any input column of the same name. All other columns pass through.
- Duplicate rows produce duplicate results, and empty input produces empty output with the usual schema.
- Ids are integers. When the smallest id takes precedence, null ids sort last.
- Text is never truncated. Task memory scales with the longest text, at a few dozen bytes per input byte.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""
