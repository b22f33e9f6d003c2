import sys

from moatlog.cli import main

sys.exit(main())
