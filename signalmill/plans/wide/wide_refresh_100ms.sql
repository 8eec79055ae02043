-- uses: mean_cells
SELECT ts, code, value FROM mean_cells WHERE resolution = '100mS'
