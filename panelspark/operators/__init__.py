"""DataFrame-to-DataFrame transformations.

Most take one of four input schemas:

* *files*: ``file_name`` and ``csv_text``, one row per extract or per chunk of a large extract;
* *staged rows*: one row per line, with its label, ``cells`` and reported total as strings;
* *totals*: one typed row per line, with ``period_start``, ``measure_name``, entity and ``total``;
* *facts*: one row per cell, with ``ref_year``, ``ref_month``, entity, ``category``, ``qty`` and
  ``amount``.

The number of entities and files grows with the data, and any one of them may be a hot key. Months
and categories have low cardinality, so their aggregates fit in an unpartitioned window.
"""
