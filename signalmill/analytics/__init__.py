"""Health, operational and statistical reports on stored readings and polled samples."""
