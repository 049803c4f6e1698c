"""``python -m eventflow``: see :mod:`eventflow.cli`."""

import sys

from eventflow.cli import main

sys.exit(main())
