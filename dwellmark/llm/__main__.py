"""Run the training-data jobs from the command line."""

import sys

from dwellmark.commands import CommandLine
from dwellmark.llm.jobs import JOB_GROUPS

main = CommandLine("dwellmark.llm", __doc__, JOB_GROUPS).main

if __name__ == "__main__":
    sys.exit(main())
