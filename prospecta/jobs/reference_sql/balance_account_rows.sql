-- Rows of the main balance-sheet account.
SELECT * FROM balance_accounts WHERE cuenta = 'CUENTA_401'
