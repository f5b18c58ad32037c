import sys

from starkiln.llm.cli import main

sys.exit(main())
