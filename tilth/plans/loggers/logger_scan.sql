-- uses: logger_lines
SELECT file_id, line_no, time, record_no,
       numbers[list_position(names, 'BattV_Min')] AS battery,
       numbers[list_position(names, 'BoxTemp_Avg')] AS box_temp,
       numbers[list_position(names, 'SEVolt_Avg(1)')] AS ch1,
       numbers[list_position(names, 'SEVolt_Avg(2)')] AS ch2,
       numbers[list_position(names, 'SEVolt_Avg(3)')] AS ch3,
       numbers[list_position(names, 'SEVolt_Avg(4)')] AS ch4,
       numbers[list_position(names, 'SEVolt_Avg(5)')] AS ch5,
       numbers[list_position(names, 'SEVolt_Avg(6)')] AS ch6,
       numbers[list_position(names, 'SEVolt_Avg(7)')] AS ch7,
       numbers[list_position(names, 'SEVolt_Avg(8)')] AS ch8,
       numbers[list_position(names, 'SEVolt_Avg(9)')] AS ch9,
       numbers[list_position(names, 'SEVolt_Avg(10)')] AS ch10,
       numbers[list_position(names, 'SEVolt_Avg(11)')] AS ch11,
       numbers[list_position(names, 'SEVolt_Avg(12)')] AS ch12
FROM logger_lines WHERE is_data
QUALIFY bool_and(time IS NOT NULL) OVER (PARTITION BY file_id)
