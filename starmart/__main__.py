"""``python -m starmart <job> --input_path ... --output_path ...``"""

from starmart.jobs.cli import main

raise SystemExit(main())
