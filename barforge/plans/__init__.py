"""Jobs: each reads the stored tables from a folder and composes operators.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame; jobs
that write do so through a :class:`~barforge.sources.Warehouse` whose root
defaults to a fresh folder under the cluster's shared checkpoint folder,
seeded read-only from ``tables_dir``.
"""
