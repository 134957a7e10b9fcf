"""fennel: Spark-native analytics for rating event logs and labelled lab measurements.

The package is organised by role:

* ``sources``   – readers and validators that turn raw tables and text lines into typed facts
* ``functions`` – column expressions (time bucketing, seeded hashing, grade recoding)
* ``operators`` – reusable DataFrame operators (splits, additive effects, reshaping,
  statistics, principal components, classification, evaluation)
* ``plans``     – end-to-end jobs over the rating and wine tables, one function per job
* ``streaming`` – Structured Streaming versions of the ingest and weekly aggregate jobs
"""

from fennel.session import get_session

__all__ = ["get_session"]
