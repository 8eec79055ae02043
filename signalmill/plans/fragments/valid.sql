-- The readings that are not error codes.
SELECT * FROM readings WHERE value NOT IN (-9999, -9998, -9997, -9996, -9995, -9994, -9993)
