from loanloom.cli import main

raise SystemExit(main())
