"""Lets `python -m starmart.llm` and `spark-submit` run a single corpus operator."""

import sys

from starmart.cli import build_command_parser, find_module_jobs, run_command
from starmart.llm import jobs

if __name__ == "__main__":
    sys.exit(
        run_command(
            build_command_parser(
                "starmart.llm", jobs.__doc__, find_module_jobs(jobs)
            ).parse_args()
        )
    )
