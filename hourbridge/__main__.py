from hourbridge.cli import main

raise SystemExit(main())
