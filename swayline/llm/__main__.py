"""``python -m swayline.llm JOB ...`` runs one corpus job."""

from swayline.cli import get_module_jobs, main
from swayline.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
