import sys

from starkiln.cli import main

sys.exit(main())
