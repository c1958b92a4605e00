"""``python -m supplyloom.llm JOB``: run one of the training-data jobs."""

import inspect
import sys

from supplyloom import cli
from supplyloom.llm import jobs

if __name__ == "__main__":
    on_a_folder = {
        name: job
        for name, job in cli.get_public_functions([jobs]).items()
        if list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
    }
    sys.exit(cli.main(jobs=on_a_folder))
