from stagetrail.cli import main

raise SystemExit(main())
