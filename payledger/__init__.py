"""payledger: a payments and wallets warehouse built on Spark DataFrames.

The package models payments, fees, settlements, disputes, transfers and daily
wallet balances as typed DataFrames, loads change feeds incrementally behind
bookmarks, checks keys and references as set-based jobs, reconciles staging
against the warehouse and answers operational and risk reports.

Layout:

* ``schema``     - declared table specs (types, keys, references, text limits)
* ``sources``    - typed readers, the calendar, staging intake, versioned tables
* ``functions``  - column expressions shared by every job (rates, day keys, ...)
* ``operators``  - reusable DataFrame operators (keyed merge, id assignment,
                   integrity checks, as-of lookup, graph iterations)
* ``plans``      - the jobs themselves, each a function of DataFrames plus a
                   ``run_*`` entry point taking ``(spark, base_path)``
* ``streaming``  - Structured Streaming versions of the loaders and reports
"""

__version__ = "0.1.0"
