-- needs: latest_grade_as_of@end_of_time
SELECT * FROM latest_grade_as_of__end_of_time
