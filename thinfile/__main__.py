from thinfile.cli import main

raise SystemExit(main())
