"""Click-stream bot detection and traffic analytics on Spark.

The library decodes JSON click records from a message bus or from spool
files, counts each address's requests in event-time windows, flags
addresses that exceed a rate limit, keeps a ban list that releases an
address once it has been quiet for the ban length, labels and archives
every event, and reports click rates and category transitions.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own relational operators, so the same code runs on a laptop and on a large
cluster; the streaming forms use Structured Streaming with watermarks and
checkpoints.
"""

from botwatch.settings import DetectionRule, BAN_SECONDS

__all__ = ["DetectionRule", "BAN_SECONDS"]
