import sys

from martkeeper.cli import main

sys.exit(main())
