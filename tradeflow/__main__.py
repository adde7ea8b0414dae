"""``python -m tradeflow``: see :mod:`tradeflow.cli`."""

import sys

from tradeflow.cli import main

sys.exit(main())
