-- uses: fixed_dimensions, exported_star, report_rows, request_answers
FROM request_answers
