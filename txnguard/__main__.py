"""``python -m txnguard``: run one job; see :mod:`txnguard.cli`."""

import sys

from txnguard.cli import main

sys.exit(main())
