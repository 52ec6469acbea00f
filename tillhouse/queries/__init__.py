"""Ready-made queries over a folder of extracts, each a function of a session and that folder.

A query that stores tables on its way puts them in ``output``. Without one it uses a scratch folder,
which lasts until the application ends.
"""

from datetime import UTC, datetime

# The instant that queries take the extracted delivery to stand for, unless they are given another.
DELIVERY_TIME = datetime(2026, 7, 1, 2, tzinfo=UTC)
