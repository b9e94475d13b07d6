"""tallyframe: word counts, keyed totals and file tables on Spark DataFrames.

Subpackages:

* ``functions``: column expressions (tokenizer, word test, amount parser,
  file decoding);
* ``sources``: tables, text files and whole stored files as DataFrames;
* ``operators``: ``DataFrame -> DataFrame`` building blocks;
* ``sinks``: text, ``key TAB value`` and bucketed outputs with write modes;
* ``plans``: end-to-end jobs and ready-made reports;
* ``streaming``: incremental versions of the counting jobs.
"""

__version__ = "0.1.0"
